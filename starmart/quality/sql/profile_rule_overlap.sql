-- Orders whose category or channel text contains several rule tokens.
WITH matched AS (
    SELECT 'category' AS field, spelling_key AS spelling, category AS winning_label, net_amount,
        [t FOR t IN ['MED', 'PETISC', 'RA', 'HIG', 'BRINQ', 'ACESS', 'SERV']
            IF contains(spelling_key, t)] AS found
    FROM fact
    UNION ALL
    SELECT 'channel', folded_channel, channel, net_amount,
        [t FOR t IN ['WHATS', 'APP', 'SITE', 'LOJA', 'TEL'] IF contains(folded_channel, t)]
    FROM fact)
SELECT field, array_to_string(found, ',') AS tokens, winning_label, count(*) AS order_count,
    count(DISTINCT spelling) AS spelling_count, sum(net_amount) AS revenue
FROM matched WHERE len(found) > 1 GROUP BY 1, 2, 3
