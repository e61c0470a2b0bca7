-- Means that skip missing values, and means that take them as zero.
WITH long AS (
    UNPIVOT (SELECT CAST(COLUMNS('^(items|net_amount|days_to)') AS DECIMAL(15, 2)) FROM fact)
    ON COLUMNS(*) INTO NAME measure VALUE v)
SELECT measure, (SELECT count(*) FROM fact) AS order_count, count(v) AS value_count,
    mean_of(v) AS mean_value, figure(sum(v), (SELECT count(*) FROM fact)) AS mean_if_zero_filled
FROM unnest(['items', 'net_amount', 'days_to_pick', 'days_to_invoice', 'days_to_dispatch',
    'days_to_deliver', 'days_total']) t (measure)
LEFT JOIN long USING (measure) GROUP BY measure
