-- Category ranks within each store size and overall.
WITH overall AS (
    SELECT category, rank() OVER (ORDER BY sum(net_amount) DESC NULLS LAST) AS overall_rank
    FROM fact GROUP BY category),
banded AS (
    SELECT size_band, category, sum(net_amount) AS revenue,
        rank() OVER (PARTITION BY size_band ORDER BY sum(net_amount) DESC NULLS LAST) AS band_rank
    FROM fact GROUP BY size_band, category)
SELECT *, band_rank = 1 AS is_leader, band_rank <> overall_rank AS rank_differs
FROM banded JOIN overall USING (category)
