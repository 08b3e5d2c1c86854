SELECT id, 'ship_id' AS column_name, ship_id AS key_value
FROM stored_facts ANTI JOIN stored_ships USING (ship_id) WHERE ship_id IS NOT NULL
UNION ALL
SELECT id, 'route_id', route_id FROM stored_facts ANTI JOIN stored_routes USING (route_id) WHERE route_id IS NOT NULL
UNION ALL
SELECT id, 'month_id', month_id::VARCHAR
FROM stored_facts ANTI JOIN stored_months USING (month_id) WHERE month_id IS NOT NULL
