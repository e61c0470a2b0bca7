-- Every raw store name with its cleaning steps and its store.
SELECT raw_name, cleaned_name, lookup_name, store_code,
    CASE WHEN cleaned_name = '' THEN 'blank' WHEN is_unknown THEN 'unmatched'
        WHEN lookup_name <> cleaned_name THEN 'alias' ELSE 'direct' END AS outcome,
    count(*) AS order_count
FROM fact GROUP BY 1, 2, 3, 4, 5
