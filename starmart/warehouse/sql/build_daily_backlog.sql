-- Every order set against every day, which the job itself avoids.
WITH waiting AS (
    SELECT is_unknown, store_code, day_key(today) AS date_key, net_amount,
        CASE WHEN dispatched_on <= today THEN 3 WHEN invoiced_on <= today THEN 2
            WHEN picked_on <= today THEN 1 ELSE 0 END AS stage
    FROM fact JOIN (
        SELECT CAST(unnest(generate_series(DATE '2023-09-01', DATE '2024-04-22', INTERVAL 1 DAY))
            AS DATE) AS today) days
        ON intake_on <= today AND today < coalesce(delivered_on, DATE '9999-12-31'))
SELECT is_unknown, store_code, date_key, rows_where(stage = 0) AS awaiting_pick,
    rows_where(stage = 1) AS awaiting_invoice, rows_where(stage = 2) AS awaiting_dispatch,
    rows_where(stage = 3) AS awaiting_delivery, sum(net_amount) AS backlog_revenue
FROM waiting GROUP BY is_unknown, store_code, date_key
