-- Cleaned names that are no store's match key.
SELECT cleaned_name, lookup_name, NOT is_unknown AS fixed_by_alias, count(*) AS order_count,
    sum(net_amount) AS revenue
FROM fact WHERE cleaned_name <> '' AND cleaned_name NOT IN (SELECT match_key FROM store)
GROUP BY 1, 2, 3
