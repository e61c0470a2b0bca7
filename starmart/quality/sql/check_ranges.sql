-- Extremes and out-of-range counts of the order date and the lags.
WITH long AS (
    UNPIVOT (SELECT nullif(order_date_key, -1) AS order_date_key, COLUMNS('^days_to') FROM fact)
    ON COLUMNS(*) INTO NAME measure VALUE v)
SELECT measure, count(v) AS checked_rows, min(v) AS min_value, max(v) AS max_value,
    rows_where(v < if(measure = 'order_date_key', 20230901, 0)) AS below_rows,
    rows_where(measure = 'order_date_key' AND v > 20240331) AS above_rows
FROM unnest(['order_date_key', 'days_to_pick', 'days_to_invoice', 'days_to_dispatch',
    'days_to_deliver', 'days_total']) t (measure)
LEFT JOIN long USING (measure) GROUP BY measure
