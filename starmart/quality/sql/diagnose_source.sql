-- Headline counts on the three staging tables.
WITH sizes AS (
    SELECT count(*) AS order_rows, (SELECT count(*) FROM stg_store) AS store_rows,
        (SELECT count(*) FROM stg_store_area) AS store_area_rows,
        (SELECT count(*) FROM (SELECT 1 FROM link GROUP BY link_code HAVING count(*) > 1))
            AS multi_area_stores,
        count(DISTINCT fold(store_name)) AS store_name_spellings,
        count(DISTINCT fold(category)) AS category_spellings
    FROM stg_order),
shares AS (
    SELECT rows_where(trimmed(store_code) = '') AS blank_store_code,
        rows_where(trimmed(store_name) = '') AS blank_store_name,
        rows_where(trimmed(picked_on) = '') AS blank_picked_on,
        rows_where(trimmed(invoiced_on) = '') AS blank_invoiced_on,
        rows_where(trimmed(dispatched_on) = '') AS blank_dispatched_on,
        rows_where(trimmed(delivered_on) = '') AS blank_delivered_on,
        rows_where(trimmed(items) IN ('', '-')) AS missing_items,
        rows_where(trimmed(net_amount) IN ('', '-')) AS missing_net_amount,
        count(read_time(ordered_at)) AS month_first_orders,
        count(read_clock(ordered_at, '%d/%m')) AS day_first_orders
    FROM stg_order)
SELECT metric, quantity, pct(quantity, (SELECT order_rows FROM sizes)) AS order_pct
FROM (UNPIVOT shares ON COLUMNS(*) INTO NAME metric VALUE quantity)
UNION ALL
SELECT metric, quantity, NULL FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME metric VALUE quantity)
