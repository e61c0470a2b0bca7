-- Allocated revenue per area, with orders, stores and links all taken from the delivered files.
WITH last_lines AS (
    SELECT f[1] AS code, norm(f[2]) AS lookup_name
    FROM extract_line WHERE kind = 'store' AND is_loaded
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) = 1),
named AS (
    SELECT lookup_name, norm(min(code)) AS link_code
    FROM last_lines WHERE lookup_name <> '' GROUP BY lookup_name),
sheet AS (
    SELECT norm(f[1]) AS link_code, norm(f[3]) AS area_code, f
    FROM extract_line WHERE kind = 'store_area' AND is_loaded AND area_code <> ''),
areas AS (
    SELECT area_code, max(trimmed(f[4])) AS area_name, max(trimmed(f[5])) AS region,
        max(read_grouped(f[6])) AS households
    FROM sheet GROUP BY area_code),
links AS (
    SELECT link_code, area_code, max(try_cast(decimal_text(f[7]) AS DECIMAL(6, 4))) AS weight
    FROM sheet WHERE link_code <> '' GROUP BY link_code, area_code),
sales AS (
    SELECT lookup_name, CAST(read_money(net_amount) AS DECIMAL(25, 2)) AS paid
    FROM named_extract_order),
allocated AS (
    SELECT area_code, sum(paid * weight) AS amount
    FROM sales JOIN named USING (lookup_name) JOIN links USING (link_code) GROUP BY area_code)
SELECT areas.*, figure(amount, 1) AS allocated_revenue,
    pct(amount, (SELECT sum(paid) FROM sales)) AS revenue_pct,
    figure(amount, households) AS revenue_per_household
FROM allocated JOIN areas USING (area_code)
