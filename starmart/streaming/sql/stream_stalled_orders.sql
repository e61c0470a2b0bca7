-- Open newest versions more than a week behind the feed's last event.
SELECT order_id AS order_number, changed_at, date_sub('hour', changed_at, clock) AS idle_hours,
    last_milestone, net_amount
FROM (SELECT *, (SELECT max(changed_at) FROM order_updates) AS clock FROM newest_fact)
WHERE delivered_on IS NULL AND changed_at + INTERVAL 168 HOUR < clock
