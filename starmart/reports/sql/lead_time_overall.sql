-- Mean lags over the whole network.
SELECT 'REDE' AS size_band, count(*) AS order_count,
    mean_of(days_to_pick) AS avg_days_to_pick, mean_of(days_to_invoice) AS avg_days_to_invoice,
    mean_of(days_to_dispatch) AS avg_days_to_dispatch,
    mean_of(days_to_deliver) AS avg_days_to_deliver, mean_of(days_total) AS avg_days_total
FROM fact
