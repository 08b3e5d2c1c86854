SELECT 'ship_dimension' AS table_name, ship_id AS key_value FROM stored_ships ANTI JOIN stored_facts USING (ship_id)
UNION ALL SELECT 'route_dimension', route_id FROM stored_routes ANTI JOIN stored_facts USING (route_id)
UNION ALL SELECT 'month_dimension', month_id::VARCHAR FROM stored_months ANTI JOIN stored_facts USING (month_id)
