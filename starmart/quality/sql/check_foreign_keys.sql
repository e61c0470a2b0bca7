-- What a correct load leaves in each foreign key, against the base calendar.
SELECT unnest(['order_date_key', 'delivery_date_key', 'store_key', 'category_key']) AS foreign_key,
    count(*) AS row_count, CAST(0 AS BIGINT) AS null_rows,
    unnest([rows_where(order_date IS NULL), rows_where(delivered_on IS NULL),
        rows_where(is_unknown), 0]) AS unknown_rows,
    unnest([rows_where(order_date NOT BETWEEN '2023-09-01' AND '2024-04-22'),
        rows_where(delivered_on NOT BETWEEN '2023-09-01' AND '2024-04-22'), 0, 0]) AS orphan_rows
FROM fact
UNION ALL
SELECT unnest(['bridge_store_code', 'bridge_area_key']), count(*), 0, 0,
    unnest([rows_where(link_code NOT IN (SELECT link_code FROM store)), 0])
FROM link
