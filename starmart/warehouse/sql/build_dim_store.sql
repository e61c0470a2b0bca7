-- Typed stores keyed in the order of their codes, and the unknown member.
SELECT row_number() OVER (ORDER BY store_code) AS store_key, false AS is_unknown, store_code,
    match_key, s.store_name, s.city, trimmed(r.state) AS state, trimmed(r.subregion) AS subregion,
    s.city_population, s.floor_m2, size_band, trimmed(r.tier) AS tier,
    trimmed(r.store_format) AS store_format
FROM store s JOIN stg_store r USING (store_code)
UNION ALL BY NAME
SELECT -1 AS store_key, true AS is_unknown, 'N/I' AS store_code, upper(label) AS match_key,
    label AS store_name, label AS city, 'N/I' AS state, label AS subregion, label AS size_band,
    label AS tier, label AS store_format
FROM (SELECT 'Nao Informado' AS label)
