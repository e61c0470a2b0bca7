-- Rows that each date format reads, per date column.
WITH readings AS (
    SELECT column_name, trim(raw_value, ' ') = '' AS is_blank, read_time(raw_value) AS month_first,
        read_clock(raw_value, '%d/%m') AS day_first, read_date(raw_value) AS iso_date,
        read_day_first(raw_value) AS day_first_date
    FROM unnest(['ordered_at', 'intake_at', 'picked_on', 'invoiced_on', 'dispatched_on',
        'delivered_on']) t (column_name)
    LEFT JOIN order_cell USING (column_name))
SELECT column_name, rows_where(is_blank) AS blank_rows, count(month_first) AS month_first_rows,
    count(day_first) AS day_first_rows, rows_where(month_first <> day_first) AS swapped_rows,
    count(iso_date) AS iso_date_rows, count(day_first_date) AS day_first_date_rows,
    rows_where(NOT is_blank AND coalesce(month_first, day_first, iso_date, day_first_date) IS NULL)
        AS unreadable_rows
FROM readings GROUP BY column_name
