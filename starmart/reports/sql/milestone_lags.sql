-- Orders per store size, lag and number of days.
SELECT size_band, lag_name, "days", count(*) AS order_count
FROM (
    UNPIVOT (SELECT unnest([size_band, 'REDE']) AS size_band, COLUMNS('^days_to') FROM fact)
    ON COLUMNS('^days_to') INTO NAME lag_name VALUE "days")
GROUP BY 1, 2, 3
