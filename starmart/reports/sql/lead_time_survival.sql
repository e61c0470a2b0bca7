-- Kaplan-Meier curves of delivery time, with open orders censored at the cut-off.
WITH durations AS (
    SELECT unnest([size_band, 'REDE']) AS size_band, delivered_on IS NULL AS is_open,
        CAST(if(is_open, DATE '2024-04-22' - intake_on, days_total) AS INTEGER) AS duration_days
    FROM fact),
counted AS (
    SELECT size_band, duration_days,
        CAST(sum(count(*)) OVER (PARTITION BY size_band ORDER BY duration_days DESC) AS BIGINT)
            AS at_risk,
        rows_where(NOT is_open) AS delivered, rows_where(is_open) AS censored
    FROM durations WHERE duration_days >= 0 GROUP BY size_band, duration_days)
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY size_band ORDER BY duration_days)
    AS undelivered_share
FROM counted
