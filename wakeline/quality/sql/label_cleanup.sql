WITH respelled AS (
    SELECT src_seq, map(list(column_name), list(coalesce(preferred, spelling))) AS labels
    FROM $label_values LEFT JOIN $label_variants USING (column_name, spelling)
    GROUP BY src_seq
)
SELECT src_seq, labels['ship_id'] AS ship_id, labels['ship_type'] AS ship_type, labels['route_id'] AS route_id,
       labels['month'] AS month, distance, labels['fuel_type'] AS fuel_type, fuel_consumption, co2_emissions,
       labels['weather_conditions'] AS weather_conditions, engine_efficiency
FROM voyages JOIN respelled USING (src_seq)
