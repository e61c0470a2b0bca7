-- Status and line counts of every delivered file.
SELECT file_name, kind, status, rows_where(is_loaded) AS loaded_rows,
    rows_where(NOT is_loaded) AS quarantined_rows
FROM extract_file LEFT JOIN extract_line USING (file_name, kind) GROUP BY file_name, kind, status
