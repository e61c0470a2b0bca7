-- Orders with at least one faulty column.
SELECT order_number, array_to_string(faults, ',') AS faulty_columns,
    CAST(len(faults) AS INTEGER) AS fault_count
FROM (
    SELECT trimmed(o.order_number) AS order_number, [fault FOR fault IN [
        if(length(trimmed(o.order_number)) > 20, 'order_number', NULL),
        if(read_time(ordered_at) IS NULL, 'ordered_at', NULL),
        if(read_time(intake_at) IS NULL, 'intake_at', NULL),
        if(trimmed(picked_on) <> '' AND read_date(picked_on) IS NULL, 'picked_on', NULL),
        if(trimmed(invoiced_on) <> '' AND read_date(invoiced_on) IS NULL, 'invoiced_on', NULL),
        if(trimmed(dispatched_on) <> '' AND read_date(dispatched_on) IS NULL,
            'dispatched_on', NULL),
        if(trimmed(delivered_on) <> '' AND read_date(delivered_on) IS NULL, 'delivered_on', NULL),
        if(length(category) > 50, 'category', NULL),
        if(trimmed(items) NOT IN ('', '-') AND read_integer(items) IS NULL, 'items', NULL),
        if(trimmed(replace(net_amount, 'R$', '')) NOT IN ('', '-')
            AND read_money(net_amount) IS NULL, 'net_amount', NULL)] IF fault IS NOT NULL] AS faults
    FROM stg_order o)
WHERE len(faults) > 0
