WITH incoming AS (
    SELECT src_seq, struct_pack(ship_id, route_id, month, distance, fuel_consumption, co2_emissions,
                                weather_conditions, engine_efficiency) AS content,
           row_number() OVER (PARTITION BY content ORDER BY src_seq) AS copy_no
    FROM $without_nan(voyages)
), held AS (
    SELECT struct_pack(ship_id, route_id, month, distance, fuel_consumption, co2_emissions,
                       weather_conditions, engine_efficiency) AS content, count(*) AS copies
    FROM $without_nan(stored_facts) LEFT JOIN stored_months USING (month_id)
    GROUP BY content
)
SELECT src_seq, unnest(incoming.content)
FROM incoming LEFT JOIN held ON incoming.content IS NOT DISTINCT FROM held.content
WHERE copy_no > coalesce(copies, 0)
