-- The gross amount whose threshold rule makes the fewest errors.
WITH amounts AS (
    SELECT channel, gross_amount, rows_where(discounted = 'Sim') AS yes_n,
        rows_where(discounted = 'Nao') AS no_n
    FROM (SELECT unnest([channel, 'REDE']) AS channel, gross_amount, discounted FROM fact)
    WHERE gross_amount IS NOT NULL AND discounted <> 'Nao Informado' GROUP BY 1, 2),
scored AS (
    SELECT channel, gross_amount AS threshold,
        CAST(sum(yes_n) OVER (PARTITION BY channel) AS BIGINT) AS all_yes,
        CAST(sum(no_n) OVER (PARTITION BY channel) AS BIGINT) AS all_no,
        CAST(sum(yes_n) OVER (PARTITION BY channel ORDER BY gross_amount) - yes_n
            + sum(no_n) OVER (PARTITION BY channel ORDER BY gross_amount DESC) AS BIGINT) AS errors
    FROM amounts)
SELECT channel, all_yes + all_no AS order_count, threshold, errors,
    least(all_yes, all_no) AS baseline_errors,
    pct(order_count - errors, order_count) AS accuracy_pct
FROM scored QUALIFY row_number() OVER (PARTITION BY channel ORDER BY errors, threshold) = 1
