WITH audit AS (
    SELECT 'ship_dimension' AS table_name, count(*) AS incoming_rows,
           count(*) FILTER (ship_id IS NULL OR ship_id IN (SELECT ship_id FROM stored_ships)) AS key_violations,
           count(*) FILTER (length(rtrim(ship_id, ' ')) > 50 OR length(rtrim(ship_type, ' ')) > 100
                            OR length(rtrim(fuel_type, ' ')) > 100) AS width_violations,
           (SELECT count(*) FROM stored_ships) AS rows_before
    FROM $dedup_keep_first
    UNION ALL
    SELECT 'route_dimension', count(*),
           count(*) FILTER (route_id IS NULL OR route_id IN (SELECT route_id FROM stored_routes)),
           count(*) FILTER (length(rtrim(route_id, ' ')) > 50), (SELECT count(*) FROM stored_routes)
    FROM $route_dimension
    UNION ALL
    SELECT 'month_dimension', count(*), count(*) FILTER (month_id IN (SELECT month_id FROM stored_months)),
           count(*) FILTER (length(rtrim(month, ' ')) > 20), (SELECT count(*) FROM stored_months)
    FROM $month_dimension
    UNION ALL
    SELECT 'fuel_fact', count(*), 0,
           count(*) FILTER (length(rtrim(ship_id, ' ')) > 50 OR length(rtrim(route_id, ' ')) > 50
                            OR length(rtrim(weather_conditions, ' ')) > 50),
           (SELECT count(*) FROM stored_facts)
    FROM voyages
)
SELECT *, rows_before + CASE WHEN sum(key_violations + width_violations) OVER () > 0 THEN 0 ELSE incoming_rows END
          AS rows_after
FROM audit
