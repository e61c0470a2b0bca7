-- The number read from each distinct text of the unit counts.
SELECT column_name, raw_value, read_integer(raw_value) AS "value",
    CASE WHEN "value" IS NOT NULL THEN 'read' WHEN trimmed(raw_value) IN ('', '-') THEN 'missing'
        ELSE 'unreadable' END AS outcome,
    count(*) AS row_count
FROM order_cell WHERE column_name IN ('items', 'returned_units', 'cancelled_items')
GROUP BY column_name, raw_value
