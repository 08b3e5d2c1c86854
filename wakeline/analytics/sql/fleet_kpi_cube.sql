SELECT grouping(ship_type, fuel_type, month_num)::INT AS level, ship_type, fuel_type, month_num, count(*) AS facts,
       sum(distance) AS distance, sum(fuel_consumption) AS fuel_consumption, sum(co2_emissions) AS co2_emissions,
       sum(fuel_consumption) / sum(distance) AS fuel_per_nm, sum(co2_emissions) / sum(distance) AS co2_per_nm
FROM $measured(stored_facts) LEFT JOIN stored_ships USING (ship_id) LEFT JOIN stored_months USING (month_id)
GROUP BY CUBE (ship_type, fuel_type, month_num)
HAVING count(*) > 0
