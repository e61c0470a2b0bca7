-- Damaged values, and distinct spellings before and after their repair.
WITH counted AS (
    SELECT column_name, raw_value, count(*) AS n,
        regexp_matches(raw_value, '[\xC2\xC3][\x80-\xBF]') AS is_damaged,
        coalesce(array_to_string([
            if(length(piece) = 1, piece, chr(unicode(piece[2]) + 64 * (unicode(piece[1]) - 194)))
            FOR piece IN regexp_extract_all(raw_value, '(?s)[\xC2\xC3][\x80-\xBF]|.')], ''), '')
            AS repaired
    FROM unnest(['store_name', 'category', 'discounted', 'channel', 'district']) t (column_name)
    LEFT JOIN order_cell USING (column_name) GROUP BY column_name, raw_value)
SELECT column_name, CAST(sum(if(is_damaged, n, 0)) AS BIGINT) AS damaged_rows,
    rows_where(is_damaged) AS damaged_values,
    count(DISTINCT fold(raw_value)) FILTER (raw_value IS NOT NULL) AS spellings_before,
    count(DISTINCT fold(repaired)) FILTER (raw_value IS NOT NULL) AS spellings_after
FROM counted GROUP BY column_name
