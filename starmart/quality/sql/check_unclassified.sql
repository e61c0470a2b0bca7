-- Spellings that no category rule matches.
SELECT spelling_key, count(*) AS order_count, count(DISTINCT raw_category) AS raw_variants,
    sum(net_amount) AS revenue
FROM fact WHERE category = 'Nao Informado' GROUP BY spelling_key
