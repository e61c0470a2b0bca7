-- Distinct values per free-text column.
SELECT column_name, count(DISTINCT raw_value) AS raw_distinct,
    count(DISTINCT fold(raw_value)) FILTER (raw_value IS NOT NULL) AS folded_distinct,
    count(DISTINCT norm(raw_value)) FILTER (raw_value IS NOT NULL) AS normed_distinct
FROM unnest(['store_name', 'category', 'discounted', 'channel', 'district']) t (column_name)
LEFT JOIN order_cell USING (column_name) GROUP BY column_name
