WITH files AS (
    SELECT file_name, min(src_seq) AS first_seq, count(*) AS records,
           list_sort(list(struct_pack(ship_id, ship_type, route_id, month, distance, fuel_type, fuel_consumption,
                                      co2_emissions, weather_conditions, engine_efficiency))) AS content
    FROM $without_nan(voyages)
    GROUP BY file_name
)
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY first_seq) AS original_file, records
FROM files
QUALIFY original_file <> file_name
