-- One row per calendar day, and the unknown member.
SELECT day_key("date") AS date_key, "date", CAST(year("date") AS INTEGER) AS "year",
    CAST(month("date") AS INTEGER) AS "month", CAST(day("date") AS INTEGER) AS "day",
    strftime("date", '%Y-%m') AS year_month,
    ['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month("date")] AS month_name,
    CAST(quarter("date") AS INTEGER) AS "quarter",
    ['Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado', 'Domingo'][isodow("date")]
        AS day_name,
    if(isodow("date") > 5, 'Sim', 'Nao') AS is_weekend
FROM calendar_day
UNION ALL BY NAME
SELECT -1 AS date_key, 'N/I' AS year_month, 'Nao Informado' AS month_name,
    'Nao Informado' AS day_name, 'N/I' AS is_weekend
