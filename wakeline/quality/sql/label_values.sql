SELECT src_seq,
       unnest(['ship_id', 'ship_type', 'route_id', 'month', 'fuel_type', 'weather_conditions']) AS column_name,
       unnest([ship_id, ship_type, route_id, month, fuel_type, weather_conditions]) AS spelling
FROM voyages
