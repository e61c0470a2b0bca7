-- Classified spellings keyed in their own order, and the unknown member.
SELECT row_number() OVER (ORDER BY spelling_key) AS category_key, false AS is_unknown,
    spelling_key, first(raw_category ORDER BY n DESC, raw_category) AS raw_category, category,
    category_group
FROM (SELECT *, count(*) OVER (PARTITION BY raw_category) AS n FROM fact)
GROUP BY spelling_key, category, category_group
UNION ALL SELECT -1, true, 'N/I', 'N/I', 'Nao Informado', 'Nao Informado'
