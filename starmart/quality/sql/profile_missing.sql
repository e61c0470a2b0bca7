-- Blank and dash values per staging column. Each table is first reduced to a list per column.
WITH listed AS (
    SELECT 'stg_order' AS table_name, * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM stg_order)
        ON COLUMNS(*) INTO NAME column_name VALUE texts)
    UNION ALL
    SELECT 'stg_store', * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM stg_store)
        ON COLUMNS(*) INTO NAME column_name VALUE texts)
    UNION ALL
    SELECT 'stg_store_area', * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM stg_store_area)
        ON COLUMNS(*) INTO NAME column_name VALUE texts)),
counted AS (
    SELECT table_name, column_name, len(texts) AS row_count,
        len([t FOR t IN texts IF trimmed(t) = '']) AS blank_rows,
        len([t FOR t IN texts IF trimmed(t) = '-']) AS dash_rows
    FROM listed)
SELECT *, pct(blank_rows + dash_rows, row_count) AS missing_pct FROM counted
