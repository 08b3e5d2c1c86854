SELECT ship_id, count(*) AS facts, count(DISTINCT month_num)::INT AS months,
       min(month_num) AS first_month, max(month_num) AS last_month,
       regr_intercept(fuel_per_nm, month_num) + regr_slope(fuel_per_nm, month_num) * min(month_num) AS first_rate,
       regr_intercept(fuel_per_nm, month_num) + regr_slope(fuel_per_nm, month_num) * max(month_num) AS last_rate
FROM $dated_facts
GROUP BY ship_id
HAVING count(DISTINCT month_num) >= 3
