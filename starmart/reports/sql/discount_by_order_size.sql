-- Discount rate and tickets per channel and class of gross amount.
SELECT channel,
    list_max([bound FOR bound IN [0, 50, 100, 200, 400, 800] IF bound <= gross_amount])
        AS gross_from,
    count(*) AS order_count, rows_where(discounted = 'Sim') AS discounted_orders,
    pct(rows_where(discounted = 'Sim'), count(*)) AS discounted_pct,
    mean_of(if(discounted = 'Sim', net_amount, NULL)) AS ticket_with_discount,
    mean_of(if(discounted = 'Nao', net_amount, NULL)) AS ticket_without_discount
FROM fact WHERE discounted <> 'Nao Informado' AND gross_amount >= 0 GROUP BY 1, 2
