WITH records AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_name, ship_id, ship_type, route_id, month, distance, fuel_type, fuel_consumption,
                     co2_emissions, weather_conditions, engine_efficiency
    ) AS copy_no
    FROM $without_nan(voyages) LEFT JOIN $calendar USING (month)
)
SELECT file_name, count(*) AS records,
       count(*) FILTER (ship_id IS NULL OR ship_type IS NULL OR route_id IS NULL OR month IS NULL OR distance IS NULL
                        OR fuel_type IS NULL OR fuel_consumption IS NULL OR co2_emissions IS NULL
                        OR weather_conditions IS NULL OR engine_efficiency IS NULL) AS incomplete,
       count(*) FILTER (distance <= 0) AS bad_distance,
       count(*) FILTER (fuel_consumption < 0 OR co2_emissions < 0) AS negative_amount,
       count(*) FILTER (engine_efficiency < 0 OR engine_efficiency > 100) AS bad_efficiency,
       count(*) FILTER (month IS NOT NULL AND month_num IS NULL) AS unknown_month,
       count(*) FILTER (month_num NOT IN (month(delivered_at), month(delivered_at - INTERVAL 1 MONTH))) AS late,
       count(*) FILTER (copy_no > 1) AS repeated
FROM records
GROUP BY file_name
