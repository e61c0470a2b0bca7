-- Match keys of several stores, with the orders that are looked up under them.
WITH shared AS (
    SELECT match_key, count(*) AS store_count, min(store_code) AS credited_store_code
    FROM store WHERE match_key <> '' GROUP BY match_key HAVING count(*) > 1)
SELECT shared.*, count(lookup_name) AS order_count, sum(net_amount) AS revenue
FROM shared LEFT JOIN fact ON lookup_name = match_key GROUP BY 1, 2, 3
