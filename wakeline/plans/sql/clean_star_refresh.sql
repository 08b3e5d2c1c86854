WITH cleaned AS (
    SELECT *, min(src_seq) OVER (PARTITION BY month) AS month_seq FROM $label_cleanup
), ships AS (
    SELECT ship_id, ship_type, fuel_type FROM cleaned QUALIFY src_seq = min(src_seq) OVER (PARTITION BY ship_id)
), corrected AS (
    SELECT src_seq, count(*) AS n FROM $label_values JOIN $label_variants USING (column_name, spelling)
    WHERE spelling != preferred GROUP BY src_seq
)
SELECT src_seq, ship_id, ships.ship_type, ships.fuel_type, route_id,
       dense_rank() OVER (ORDER BY month_seq)::INT AS month_id, month, month_num, weather_conditions,
       coalesce(n, 0)::INT AS corrections
FROM cleaned LEFT JOIN ships USING (ship_id) LEFT JOIN $calendar USING (month) LEFT JOIN corrected USING (src_seq)
