-- Quantiles of each lag: the smallest value that the given share of orders does not exceed.
WITH long AS (
    UNPIVOT (SELECT unnest([size_band, 'REDE']) AS size_band, COLUMNS('^days_to') FROM fact)
    ON COLUMNS('^days_to') INTO NAME lag_name VALUE lag_days),
sorted AS (
    SELECT size_band, lag_name, count(*) AS n, list(lag_days ORDER BY lag_days) AS lags
    FROM long GROUP BY size_band, lag_name)
SELECT size_band, lag_name, n AS value_count, lags[(50 * n + 99) // 100] AS p50,
    lags[(90 * n + 99) // 100] AS p90, lags[(99 * n + 99) // 100] AS p99
FROM sorted
