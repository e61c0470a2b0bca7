-- Ratio and difference of the two mean tickets, and their range over known channels.
WITH channels AS (
    SELECT channel, sum(net_amount) FILTER (discounted = 'Sim') AS yes_sum,
        count(net_amount) FILTER (discounted = 'Sim') AS yes_n,
        sum(net_amount) FILTER (discounted = 'Nao') AS no_sum,
        count(net_amount) FILTER (discounted = 'Nao') AS no_n
    FROM fact GROUP BY channel),
compared AS (
    SELECT channel, figure(yes_sum * no_n, no_sum * yes_n) AS ticket_ratio,
        figure(yes_sum * no_n - no_sum * yes_n, yes_n * no_n) AS ticket_difference
    FROM channels)
SELECT *, min(ticket_ratio) FILTER (channel <> 'Nao Informado') OVER () AS min_ratio,
    max(ticket_ratio) FILTER (channel <> 'Nao Informado') OVER () AS max_ratio,
    min(ticket_difference) FILTER (channel <> 'Nao Informado') OVER () AS min_difference,
    max(ticket_difference) FILTER (channel <> 'Nao Informado') OVER () AS max_difference
FROM compared
