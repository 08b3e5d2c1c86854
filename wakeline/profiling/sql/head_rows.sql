SELECT src_seq, ship_id, ship_type, route_id, month, distance, fuel_type, fuel_consumption, co2_emissions,
       weather_conditions, engine_efficiency
FROM voyages ORDER BY src_seq LIMIT 5
