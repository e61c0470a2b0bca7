-- Areas connected through shared stores, by transitive closure.
WITH RECURSIVE reach (area_code, reached) AS (
    SELECT area_code, area_code FROM area
    UNION
    SELECT reach.area_code, onward.area_code
    FROM reach JOIN link ON link.area_code = reach.reached JOIN link onward USING (link_code)),
member AS (SELECT area_code, min(reached) AS territory FROM reach GROUP BY area_code),
served AS (SELECT DISTINCT territory, link_code FROM member JOIN link USING (area_code)),
stores AS (SELECT territory, count(*) AS n FROM served GROUP BY territory),
earned AS (
    SELECT territory, sum(net_amount) AS amount
    FROM served JOIN fact USING (link_code) GROUP BY territory)
SELECT area_code, territory, count(*) OVER (PARTITION BY territory) AS area_count,
    coalesce(n, 0) AS store_count, amount AS territory_revenue
FROM member LEFT JOIN stores USING (territory) LEFT JOIN earned USING (territory)
