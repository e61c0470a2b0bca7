-- Both readings of every distinct money text.
SELECT raw_value AS raw_text, read_money(raw_value) AS amount,
    CASE WHEN regexp_full_match(bare_amount(raw_value), '[0-9]{1,3}(\.[0-9]{3})+')
        THEN read_money(replace(raw_value, '.', '')) ELSE amount END AS amount_if_grouped,
    count(*) AS occurrences
FROM order_cell WHERE column_name LIKE '%_amount' GROUP BY raw_value
