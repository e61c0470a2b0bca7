-- Orders by the reading of dots under which their three amounts balance.
WITH readings AS (
    SELECT [read_money(t) FOR t IN [gross_amount, discount_amount, net_amount]] AS d,
        [read_money(if(regexp_full_match(bare_amount(t), '[0-9]{1,3}(\.[0-9]{3})+'),
            replace(t, '.', ''), t)) FOR t IN [gross_amount, discount_amount, net_amount]] AS g
    FROM stg_order)
SELECT CASE WHEN list_count(d) < 3 THEN 'incomplete'
        WHEN d[1] = d[2] + d[3] THEN if(g[1] = g[2] + g[3], 'either', 'decimal_dot')
        WHEN g[1] = g[2] + g[3] THEN 'grouping_dot' ELSE 'neither' END AS balances_with,
    count(*) AS order_count, sum(d[3]) AS revenue, sum(g[3]) AS revenue_if_grouped
FROM readings GROUP BY 1
