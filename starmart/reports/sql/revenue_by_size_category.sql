-- Revenue per store size and category.
SELECT size_band, category, sum(net_amount) AS revenue,
    row_number() OVER (ORDER BY size_band, sum(net_amount) DESC NULLS LAST, category) AS rank_no
FROM fact GROUP BY size_band, category
