-- Orders with each kind of gap.
SELECT gap, order_count, pct(order_count, all_orders) AS order_pct, rank_no
FROM (
    SELECT count(*) AS all_orders, unnest(range(1, 7)) AS rank_no,
        unnest(['pedidos sem loja identificada (linha -1)', 'entregas ainda nao concluidas',
            'pedidos sem quantidade de itens', 'pedidos sem valor liquido',
            'pedidos sem canal informado', 'pedidos sem informacao de desconto']) AS gap,
        unnest([rows_where(is_unknown), rows_where(delivered_on IS NULL),
            rows_where(items IS NULL), rows_where(net_amount IS NULL),
            rows_where(channel = 'Nao Informado'),
            rows_where(discounted = 'Nao Informado')]) AS order_count
    FROM fact)
