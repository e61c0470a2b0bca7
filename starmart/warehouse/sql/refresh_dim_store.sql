-- The earliest snapshots with today's register merged in.
WITH earliest AS (
    SELECT link_code, {'match_key': match_key, 'tier': tier, 'floor_m2': floor_m2} AS was
    FROM store_snapshot QUALIFY taken_on = min(taken_on) OVER (PARTITION BY link_code)),
today AS (
    SELECT link_code, store_code AS written_code,
        {'match_key': match_key, 'tier': tier, 'floor_m2': floor_m2} AS listed
    FROM store WHERE link_code <> ''
    QUALIFY store_code = min(store_code) OVER (PARTITION BY link_code)),
merged AS (
    SELECT *, coalesce(listed, was) AS kept,
        row_number() OVER (ORDER BY was IS NULL, if(was IS NULL, written_code, link_code)) AS place
    FROM earliest FULL JOIN today USING (link_code))
SELECT link_code AS store_code,
    CASE WHEN was IS NULL THEN 'inserted' WHEN listed IS NULL THEN 'retained'
        WHEN was IS DISTINCT FROM listed THEN 'updated' ELSE 'unchanged' END AS "action",
    kept.match_key AS match_key, kept.tier AS tier, kept.floor_m2 AS floor_m2,
    band_of(kept.floor_m2) AS size_band, if(was IS NULL, NULL, place) AS key_before,
    place AS key_after
FROM merged
