-- The stage with the greatest mean, per store size and for the network.
WITH staged AS (
    SELECT coalesce(size_band, 'REDE') AS size_band,
        unnest(['days_to_pick', 'days_to_invoice', 'days_to_dispatch', 'days_to_deliver']) AS step,
        unnest([1, 2, 3, 4]) AS step_no,
        unnest([sum(days_to_pick), sum(days_to_invoice), sum(days_to_dispatch),
            sum(days_to_deliver)]) AS step_sum,
        unnest([count(days_to_pick), count(days_to_invoice), count(days_to_dispatch),
            count(days_to_deliver)]) AS step_n,
        sum(days_total) AS total_sum, count(days_total) AS total_n
    FROM fact GROUP BY ROLLUP (fact.size_band) HAVING count(*) > 0)
SELECT size_band, CASE WHEN step_n > 0 THEN step END AS stage,
    figure(step_sum, step_n) AS avg_stage_days, figure(total_sum, total_n) AS avg_days_total,
    pct(step_sum * total_n, total_sum * step_n) AS stage_pct
FROM staged
QUALIFY row_number() OVER (
    PARTITION BY size_band ORDER BY step_sum / nullif(step_n, 0) DESC NULLS LAST, step_no) = 1
