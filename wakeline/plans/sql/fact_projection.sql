SELECT ship_id, route_id, distance, fuel_consumption, co2_emissions, weather_conditions, engine_efficiency,
       fuel_per_nm, co2_per_nm, eff_grade, co2_grade, month, src_seq
FROM $graded(voyages)
