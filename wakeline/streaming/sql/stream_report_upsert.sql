SELECT report_id, delivery_id, sent_at,
       ship_id, ship_type, route_id, month, distance, fuel_type, fuel_consumption, co2_emissions,
       weather_conditions, engine_efficiency
FROM $parsed_messages
WHERE readable OR payload IS NULL
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY sent_at DESC, delivery_id DESC) = 1 AND readable
