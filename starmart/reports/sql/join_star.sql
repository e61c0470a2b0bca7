-- Sales per month, subregion, store format and category group.
SELECT order_month, if(is_unknown, 'Nao Informado', trimmed(s.subregion)) AS subregion,
    if(is_unknown, 'Nao Informado', trimmed(s.store_format)) AS store_format, category_group,
    count(*) AS order_count, CAST(sum(items) AS BIGINT) AS items_sold, sum(net_amount) AS revenue
FROM fact LEFT JOIN stg_store s USING (store_code) GROUP BY 1, 2, 3, 4
