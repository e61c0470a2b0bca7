-- Age and wait of open orders at the cut-off.
SELECT size_band, last_milestone, count(*) AS open_orders, sum(net_amount) AS revenue,
    mean_of(age_days) AS avg_age_days, mean_of(wait_days) AS avg_wait_days,
    CAST(max(age_days) AS INTEGER) AS max_age_days
FROM (
    SELECT *, DATE '2024-04-22' - intake_on AS age_days,
        DATE '2024-04-22' - CASE last_milestone
            WHEN 'dispatched' THEN dispatched_on WHEN 'invoiced' THEN invoiced_on
            WHEN 'picked' THEN picked_on ELSE intake_on END AS wait_days
    FROM fact WHERE delivered_on IS NULL)
GROUP BY size_band, last_milestone
