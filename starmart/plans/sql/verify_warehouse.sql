-- The verdicts that a correctly built warehouse receives.
SELECT *, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT 0 AS fact_row_count, 0 AS foreign_keys,
            count(DISTINCT spelling_key) FILTER (category = 'Nao Informado')
                AS categories_classified,
            rows_where(is_unknown AND trimmed(raw_name) <> '') AS store_names_matched,
            (SELECT count(*) FROM (
                SELECT 1 FROM link GROUP BY link_code
                HAVING count(weight) < count(*) OR sum(weight) <> 1)) AS weights_sum_to_one,
            rows_where(order_date_key NOT BETWEEN 20230901 AND 20240331) AS order_period,
            rows_where(days_to_pick < 0 OR days_to_invoice < 0 OR days_to_dispatch < 0
                OR days_to_deliver < 0 OR days_total < 0) AS no_negative_lag
        FROM fact)
    ON COLUMNS(*) INTO NAME check_name VALUE violations)
