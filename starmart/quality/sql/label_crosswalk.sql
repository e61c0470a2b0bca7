-- The standard label of every raw spelling.
SELECT column_name AS field, raw_value,
    CASE column_name WHEN 'category' THEN category_of(fold(raw_value))
        WHEN 'channel' THEN channel_of(fold(raw_value)) ELSE flag_of(norm(raw_value)) END AS label,
    count(*) AS order_count
FROM order_cell WHERE column_name IN ('category', 'channel', 'discounted')
GROUP BY column_name, raw_value
