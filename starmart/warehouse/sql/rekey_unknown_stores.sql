-- Orders per store when names are matched directly, and after aliases rescue the unmatched.
WITH moments AS (
    SELECT unnest([false, true]) AS is_after, net_amount,
        unnest([direct.store_code,
            coalesce(direct.store_code, if(fact.is_unknown, NULL, fact.store_code))]) AS code
    FROM fact LEFT JOIN named_store direct ON direct.match_key = fact.cleaned_name)
SELECT code IS NULL AS is_unknown, coalesce(code, 'N/I') AS store_code,
    rows_where(NOT is_after) AS orders_before, rows_where(is_after) AS orders_after,
    sum(net_amount) FILTER (NOT is_after) AS revenue_before,
    sum(net_amount) FILTER (is_after) AS revenue_after
FROM moments GROUP BY code
