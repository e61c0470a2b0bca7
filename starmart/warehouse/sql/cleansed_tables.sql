-- DuckDB views of the cleansed inputs, shared by all the cross-check statements.

CREATE VIEW store AS
SELECT store_code, norm(store_code) AS link_code, norm(store_name) AS match_key,
    trimmed(store_name) AS store_name, trimmed(city) AS city,
    read_grouped(city_population) AS city_population, read_integer(floor_m2) AS floor_m2,
    band_of(read_integer(floor_m2)) AS size_band, tier_of(tier) AS tier
FROM stg_store;

CREATE VIEW named_store AS
SELECT * FROM store WHERE match_key <> ''
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY store_code) = 1;

CREATE VIEW name_alias AS
SELECT norm(alias_name) AS alias_name, min(norm(target_name)) AS target_name
FROM store_aliases a WHERE norm(a.alias_name) <> '' AND norm(a.target_name) <> '' GROUP BY 1;

CREATE VIEW area AS
SELECT norm(area_code) AS area_code, max(trimmed(area_name)) AS area_name,
    max(trimmed(region)) AS region, max(read_grouped(households)) AS households
FROM stg_store_area a WHERE norm(a.area_code) <> '' GROUP BY 1;

CREATE VIEW link AS
SELECT norm(store_code) AS link_code, norm(area_code) AS area_code,
    max(try_cast(decimal_text(weight) AS DECIMAL(6, 4))) AS weight
FROM stg_store_area a WHERE norm(a.store_code) <> '' AND norm(a.area_code) <> '' GROUP BY 1, 2;

CREATE VIEW district_area AS
SELECT norm(district) AS district, min(norm(area_code)) AS area_code
FROM district_areas a WHERE norm(a.district) <> '' AND norm(a.area_code) <> ''
GROUP BY 1 HAVING count(DISTINCT norm(a.area_code)) = 1;

CREATE VIEW store_snapshot AS
SELECT norm(store_code) AS link_code, read_day_first(updated_on) AS taken_on,
    tier_of(tier) AS tier, norm(store_name) AS match_key, read_integer(floor_m2) AS floor_m2
FROM store_snapshots WHERE link_code <> '' AND taken_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link_code, taken_on ORDER BY record_id DESC) = 1;

CREATE VIEW typed_order AS
SELECT update_id, changed_at, received_at,
    txt(o.store_name) AS raw_name, txt(o.category) AS raw_category,
    trimmed(o.order_number) AS order_number, norm(o.order_number) AS order_id,
    read_time(o.ordered_at) AS ordered_at, CAST(read_time(o.intake_at) AS DATE) AS intake_on,
    read_date(o.picked_on) AS picked_on, read_date(o.invoiced_on) AS invoiced_on,
    read_date(o.dispatched_on) AS dispatched_on, read_date(o.delivered_on) AS delivered_on,
    norm(o.store_code) AS stated_code, norm(o.district) AS district,
    norm(replace(replace(o.store_name, '/SC', ''), '  ', ' ')) AS cleaned_name,
    fold(o.category) AS spelling_key, fold(o.channel) AS folded_channel,
    flag_of(norm(o.discounted)) AS discounted, read_integer(o.items) AS items,
    read_money(o.net_amount) AS net_amount, read_money(o.gross_amount) AS gross_amount
FROM (SELECT * FROM stg_order UNION ALL BY NAME SELECT DISTINCT * FROM order_updates) o;

CREATE VIEW any_fact AS
SELECT o.*, CAST(ordered_at AS DATE) AS order_date,
    coalesce(strftime(ordered_at, '%Y-%m'), 'N/I') AS order_month,
    day_key(ordered_at) AS order_date_key, day_key(delivered_on) AS delivery_date_key,
    category_of(spelling_key) AS category, group_of(category_of(spelling_key)) AS category_group,
    channel_of(folded_channel) AS channel,
    CAST(picked_on - intake_on AS INTEGER) AS days_to_pick,
    CAST(invoiced_on - picked_on AS INTEGER) AS days_to_invoice,
    CAST(dispatched_on - invoiced_on AS INTEGER) AS days_to_dispatch,
    CAST(delivered_on - dispatched_on AS INTEGER) AS days_to_deliver,
    CAST(delivered_on - intake_on AS INTEGER) AS days_total,
    CASE WHEN dispatched_on IS NOT NULL THEN 'dispatched'
        WHEN invoiced_on IS NOT NULL THEN 'invoiced'
        WHEN picked_on IS NOT NULL THEN 'picked' ELSE 'intake' END AS last_milestone,
    coalesce(a.target_name, cleaned_name) AS lookup_name,
    s.store_code IS NULL AS is_unknown, coalesce(s.store_code, 'N/I') AS store_code, s.link_code,
    coalesce(s.size_band, 'Nao Informado') AS size_band, coalesce(s.tier, 'NAO INFORMADO') AS tier
FROM typed_order o
LEFT JOIN name_alias a ON a.alias_name = o.cleaned_name
LEFT JOIN named_store s ON s.match_key = coalesce(a.target_name, o.cleaned_name);

CREATE VIEW fact AS
SELECT * FROM any_fact WHERE update_id IS NULL;

CREATE VIEW feed_fact AS
SELECT * FROM any_fact WHERE update_id IS NOT NULL;

CREATE VIEW newest_fact AS
SELECT * FROM feed_fact WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1;

CREATE VIEW merged_fact AS
SELECT * FROM fact WHERE order_id NOT IN (SELECT order_id FROM newest_fact)
UNION ALL SELECT * FROM newest_fact;

CREATE VIEW calendar_day AS
SELECT CAST(unnest(generate_series(
    least(DATE '2023-09-01', min(order_date), min(delivered_on)),
    greatest(DATE '2024-04-22', max(order_date), max(delivered_on)),
    INTERVAL 1 DAY)) AS DATE) AS "date"
FROM fact;

CREATE VIEW order_cell AS
SELECT * FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM stg_order)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_value);

CREATE VIEW area_gap AS
SELECT *, CAST(nearest(
        100000000 * (households * millionths(all_amount) - millionths(amount) * all_households),
        all_households * millionths(all_amount)) * 0.000001 AS DECIMAL(32, 6)) AS gap_points
FROM (
    SELECT area_code, households, coalesce(allocated, 0) AS amount,
        sum(households) OVER () AS all_households, (SELECT sum(net_amount) FROM fact) AS all_amount
    FROM area LEFT JOIN (
        SELECT area_code, sum(CAST(net_amount AS DECIMAL(25, 2)) * weight) AS allocated
        FROM fact JOIN link USING (link_code) GROUP BY area_code) sold USING (area_code));
