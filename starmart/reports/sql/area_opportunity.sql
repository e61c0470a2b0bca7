-- Areas by the gap between their share of households and of revenue.
SELECT area_code, households, pct(households, all_households) AS household_pct,
    pct(amount, all_amount) AS revenue_pct, figure(amount, households) AS revenue_per_household,
    figure(all_amount, all_households) AS network_per_household, gap_points,
    row_number() OVER (ORDER BY gap_points DESC NULLS LAST, area_code) AS rank_no
FROM area_gap
