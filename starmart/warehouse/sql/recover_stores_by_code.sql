-- Orders per store as found by name, and after the stated code rescues the unmatched.
WITH coded AS (
    SELECT link_code AS stated_code, min(store_code) AS coded_store
    FROM store WHERE link_code <> '' GROUP BY link_code),
moments AS (
    SELECT unnest([false, true]) AS is_after, net_amount,
        unnest([if(is_unknown, NULL, store_code), if(is_unknown, coded_store, store_code)]) AS code
    FROM fact LEFT JOIN coded USING (stated_code))
SELECT code IS NULL AS is_unknown, coalesce(code, 'N/I') AS store_code,
    rows_where(NOT is_after) AS orders_before, rows_where(is_after) AS orders_after,
    sum(net_amount) FILTER (NOT is_after) AS revenue_before,
    sum(net_amount) FILTER (is_after) AS revenue_after
FROM moments GROUP BY code
