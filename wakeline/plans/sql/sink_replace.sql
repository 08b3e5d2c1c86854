WITH ships AS $ship_dimension, routes AS $route_dimension, built AS $build_star, facts AS $without_nan(built),
     month_rows AS (SELECT month, month_num, month_id FROM $month_dimension)
SELECT 'ship_dimension' AS table_name, * FROM $column_fill(ships)
UNION ALL SELECT 'route_dimension', * FROM $column_fill(routes)
UNION ALL SELECT 'month_dimension', * FROM $column_fill(month_rows)
UNION ALL SELECT 'fuel_fact', * FROM $column_fill(facts)
