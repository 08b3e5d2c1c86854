SELECT 'ship_dimension' AS table_name, count(DISTINCT ship_id) AS table_rows
FROM (SELECT ship_id FROM stored_ships UNION ALL SELECT ship_id FROM voyages)
UNION ALL
SELECT 'route_dimension', count(DISTINCT route_id)
FROM (SELECT route_id FROM stored_routes UNION ALL SELECT route_id FROM voyages)
UNION ALL
SELECT 'month_dimension', count(*)
FROM (SELECT month FROM stored_months UNION ALL (SELECT month FROM voyages EXCEPT SELECT month FROM stored_months))
UNION ALL
SELECT 'fuel_fact', (SELECT count(*) FROM stored_facts) + (SELECT count(*) FROM voyages)
