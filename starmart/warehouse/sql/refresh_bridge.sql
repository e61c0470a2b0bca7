-- Each area's links and allocated revenue before and after the delivered sheet is merged in.
WITH revised AS (
    SELECT norm(f[1]) AS link_code, norm(f[3]) AS area_code, read_grouped(f[6]) AS homes,
        try_cast(decimal_text(f[7]) AS DECIMAL(6, 4)) AS share
    FROM extract_line WHERE kind = 'store_area' AND is_loaded AND norm(f[3]) <> ''),
accepted AS (
    SELECT * FROM (
        SELECT link_code, area_code, max(share) AS weight
        FROM revised WHERE link_code <> '' GROUP BY link_code, area_code)
    QUALIFY bool_and(weight IS NOT NULL) OVER (PARTITION BY link_code)
        AND sum(weight) OVER (PARTITION BY link_code) = 1),
moments AS (
    SELECT *, false AS is_after FROM link
    UNION ALL SELECT *, true FROM link WHERE link_code NOT IN (SELECT link_code FROM accepted)
    UNION ALL SELECT *, true FROM accepted),
areas AS (
    SELECT area_code, if(is_revised, homes, households) AS households, is_old,
        row_number() OVER (ORDER BY is_old IS NULL, area_code) AS place
    FROM (SELECT *, true AS is_old FROM area) stored FULL JOIN (
        SELECT area_code, max(homes) AS homes, true AS is_revised
        FROM revised GROUP BY area_code) delivered USING (area_code)),
sales AS (
    SELECT link_code, CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount
    FROM fact GROUP BY link_code)
SELECT area_code, households, rows_where(NOT is_after) AS links_before,
    rows_where(is_after) AS links_after,
    round(sum(amount * weight) FILTER (NOT is_after), 2) AS revenue_before,
    round(sum(amount * weight) FILTER (is_after), 2) AS revenue_after,
    if(is_old, place, NULL) AS key_before, place AS key_after
FROM areas LEFT JOIN moments USING (area_code) LEFT JOIN sales USING (link_code)
GROUP BY area_code, households, is_old, place
