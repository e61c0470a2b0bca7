-- Stated store codes that differ from the store found by name.
SELECT stated_code, store_code AS matched_code,
    CASE WHEN stated_code NOT IN (SELECT link_code FROM store) THEN 'code_not_in_register'
        WHEN bool_or(is_unknown) THEN 'recoverable' ELSE 'conflict' END AS finding,
    count(*) AS order_count, sum(net_amount) AS revenue
FROM fact WHERE stated_code <> '' AND stated_code IS DISTINCT FROM link_code
GROUP BY stated_code, store_code
