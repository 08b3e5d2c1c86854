WITH all_keys AS (
    SELECT 'ship_dimension' AS table_name, ship_id AS key_value, true AS is_stored FROM stored_ships
    UNION ALL SELECT 'ship_dimension', ship_id, false FROM $ship_dimension
    UNION ALL SELECT 'route_dimension', route_id, true FROM stored_routes
    UNION ALL SELECT 'route_dimension', route_id, false FROM $route_dimension
    UNION ALL SELECT 'month_dimension', month_id::VARCHAR, true FROM stored_months
    UNION ALL SELECT 'month_dimension', month_id::VARCHAR, false FROM $month_dimension
    UNION ALL SELECT 'fuel_fact', id::VARCHAR, true FROM stored_facts
)
SELECT table_name, key_value, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows
FROM all_keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
