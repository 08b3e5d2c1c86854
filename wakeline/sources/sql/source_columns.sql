SELECT column_name, (position - 1)::INT AS position,
       column_name IN ('distance', 'fuel_consumption', 'co2_emissions', 'engine_efficiency') AS is_measure
FROM unnest(['ship_id', 'ship_type', 'route_id', 'month', 'distance', 'fuel_type', 'fuel_consumption',
             'co2_emissions', 'weather_conditions', 'engine_efficiency'])
     WITH ORDINALITY AS names(column_name, position)
