WITH totals AS (SELECT ship_id, month_num, sum(co2_emissions) AS co2_emissions FROM $dated_facts GROUP BY ALL)
SELECT t.*, sum(t.co2_emissions) OVER (PARTITION BY t.ship_id ORDER BY t.month_num) AS year_to_date,
       t.co2_emissions / p.co2_emissions AS vs_previous
FROM totals AS t LEFT JOIN totals AS p ON p.ship_id = t.ship_id AND p.month_num = t.month_num - 1
