-- Frequencies of the standard labels.
SELECT field, label, count(*) AS order_count,
    pct(count(*), (SELECT count(*) FROM fact)) AS order_pct,
    count(*) OVER (PARTITION BY field) AS label_count
FROM (
    UNPIVOT (SELECT category, category_group, channel, discounted FROM fact)
    ON COLUMNS(*) INTO NAME field VALUE label)
GROUP BY field, label
