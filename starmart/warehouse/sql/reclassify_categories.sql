-- What moves when the token RA is tested last.
SELECT category AS old_category,
    CASE WHEN category <> 'Racao' THEN category WHEN contains(spelling_key, 'HIG') THEN 'Higiene'
        WHEN contains(spelling_key, 'BRINQ') THEN 'Brinquedo'
        WHEN contains(spelling_key, 'ACESS') THEN 'Acessorio'
        WHEN contains(spelling_key, 'SERV') THEN 'Servico' ELSE 'Racao' END AS new_category,
    count(DISTINCT spelling_key) AS spelling_count, count(*) AS order_count,
    sum(net_amount) AS revenue
FROM fact GROUP BY 1, 2
