-- Nearest match keys of the unmatched names, by brute force over all keys of like length.
WITH unmatched AS (
    SELECT cleaned_name, count(*) AS order_count
    FROM fact WHERE is_unknown AND cleaned_name <> '' GROUP BY cleaned_name),
-- DuckDB counts edits in bytes, so each pair's other characters become unused control codes.
pairs AS (
    SELECT cleaned_name, store_code,
        coalesce(array_to_string(list_distinct(
            regexp_extract_all(cleaned_name || match_key, '[^ -~]')), ''), '') AS rare,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 32)], '') AS stand_ins,
        levenshtein(translate(cleaned_name, rare, stand_ins), translate(match_key, rare, stand_ins))
            AS distance
    FROM unmatched JOIN named_store ON abs(length(cleaned_name) - length(match_key)) <= 2),
closest AS (
    SELECT * FROM pairs WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY cleaned_name))
SELECT cleaned_name, order_count, min(store_code) AS suggested_store_code,
    CAST(min(distance) AS INTEGER) AS distance, count(store_code) AS candidate_count
FROM unmatched LEFT JOIN closest USING (cleaned_name) GROUP BY cleaned_name, order_count
