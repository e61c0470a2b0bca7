-- Total revenue against its allocated and unallocatable parts.
SELECT *, CAST(total_revenue - unknown_store_revenue - unlinked_revenue AS DECIMAL(38, 6))
        - allocated_revenue AS difference,
    difference = 0 AS balanced
FROM (
    SELECT coalesce(sum(net_amount), 0) AS total_revenue,
        (SELECT coalesce(sum(CAST(net_amount AS DECIMAL(25, 2)) * weight), 0)
            FROM fact JOIN link USING (link_code)) AS allocated_revenue,
        coalesce(sum(net_amount) FILTER (is_unknown), 0) AS unknown_store_revenue,
        (SELECT coalesce(sum(net_amount), 0) FROM fact ANTI JOIN link USING (link_code)
            WHERE NOT is_unknown) AS unlinked_revenue
    FROM fact)
