-- Mean lags per store size, slowest first.
SELECT *, row_number() OVER (ORDER BY avg_days_total DESC NULLS LAST, size_band) AS rank_no
FROM (
    SELECT size_band, count(*) AS order_count,
        mean_of(days_to_pick) AS avg_days_to_pick, mean_of(days_to_invoice) AS avg_days_to_invoice,
        mean_of(days_to_dispatch) AS avg_days_to_dispatch,
        mean_of(days_to_deliver) AS avg_days_to_deliver, mean_of(days_total) AS avg_days_total
    FROM fact GROUP BY size_band)
