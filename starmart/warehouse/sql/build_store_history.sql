-- One version per change of tier.
SELECT link_code AS store_code, CAST(row_number() OVER by_day AS INTEGER) AS version_no, tier,
    taken_on AS valid_from, lead(taken_on) OVER by_day AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM store_snapshot
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY link_code ORDER BY taken_on))
WINDOW by_day AS (PARTITION BY link_code ORDER BY taken_on)
