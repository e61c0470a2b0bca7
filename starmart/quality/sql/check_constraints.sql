-- Violations of the length, not-null and key constraints.
SELECT 'stg_order' AS table_name,
    unnest(['order_number', 'category', 'ordered_at', 'delivered_on']) AS column_name,
    unnest(['length', 'length', 'not_null', 'not_null']) AS "rule",
    unnest([rows_where(length(trimmed(order_number)) > 20), rows_where(length(category) > 50),
        rows_where(read_time(ordered_at) IS NULL),
        rows_where(trimmed(delivered_on) <> '' AND read_date(delivered_on) IS NULL)]) AS violations
FROM stg_order
UNION ALL
SELECT 'stg_store',
    unnest(['store_code', 'store_name', 'city', 'state', 'subregion', 'tier', 'store_format']),
    'length',
    unnest([rows_where(length(store_code) > 10), rows_where(length(trimmed(store_name)) > 80),
        rows_where(length(trimmed(city)) > 60), rows_where(length(trimmed(state)) > 3),
        rows_where(length(trimmed(subregion)) > 40), rows_where(length(trimmed(tier)) > 15),
        rows_where(length(trimmed(store_format)) > 20)])
FROM stg_store
UNION ALL
SELECT 'stg_store_area',
    unnest(['store_code', 'area_code', 'area_name', 'region', 'store_code', 'area_code',
        'store_code,area_code']),
    unnest(['length', 'length', 'length', 'length', 'not_null', 'not_null', 'unique']),
    unnest([rows_where(length(trimmed(store_code)) > 10),
        rows_where(length(trimmed(area_code)) > 10), rows_where(length(trimmed(area_name)) > 60),
        rows_where(length(trimmed(region)) > 30), rows_where(trimmed(store_code) = ''),
        rows_where(trimmed(area_code) = ''),
        rows_where(norm(store_code) <> '' AND norm(area_code) <> '') - (SELECT count(*) FROM link)])
FROM stg_store_area
