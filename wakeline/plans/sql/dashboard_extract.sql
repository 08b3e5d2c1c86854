SELECT id, ship_id, ship_type, fuel_type, route_id, month, month_num,
       distance, fuel_consumption, co2_emissions, weather_conditions, engine_efficiency,
       fuel_per_nm, co2_per_nm, eff_grade, co2_grade
FROM $graded(stored_facts) LEFT JOIN stored_ships USING (ship_id) LEFT JOIN stored_months USING (month_id)
