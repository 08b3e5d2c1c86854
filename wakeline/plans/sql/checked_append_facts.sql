-- All columns of the loaded facts but the load time.
WITH loadable AS (
    SELECT * REPLACE (left(ship_id, 50) AS ship_id, left(route_id, 50) AS route_id, left(month, 20) AS month,
                      left(weather_conditions, 50) AS weather_conditions)
    FROM $csv_scan
    WHERE length(rtrim(ship_id, ' ')) <= 50 AND length(rtrim(route_id, ' ')) <= 50
      AND coalesce(length(rtrim(weather_conditions, ' ')), 0) <= 50 AND coalesce(length(rtrim(month, ' ')), 0) <= 20
      AND coalesce(length(rtrim(ship_type, ' ')), 0) <= 100 AND coalesce(length(rtrim(fuel_type, ' ')), 0) <= 100
)
SELECT row_number() OVER (ORDER BY src_seq) AS id, ship_id, route_id, month_id,
       distance, fuel_consumption, co2_emissions, weather_conditions, engine_efficiency,
       fuel_per_nm, co2_per_nm, eff_grade, co2_grade
FROM $month_keyed(loadable)
