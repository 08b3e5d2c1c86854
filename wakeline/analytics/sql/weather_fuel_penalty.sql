WITH facts AS (
    SELECT *, sum(fuel_consumption) FILTER (weather_conditions = 'Calm') OVER leg
              / sum(distance) FILTER (weather_conditions = 'Calm') OVER leg AS calm_rate
    FROM $measured(stored_facts)
    WHERE ship_id IS NOT NULL AND route_id IS NOT NULL
    WINDOW leg AS (PARTITION BY ship_id, route_id)
)
SELECT ship_type, weather_conditions, count(*) AS facts, sum(fuel_consumption) AS actual_fuel,
       sum(distance * calm_rate) AS calm_fuel, actual_fuel / calm_fuel AS fuel_ratio
FROM facts LEFT JOIN stored_ships USING (ship_id)
WHERE weather_conditions <> 'Calm' AND calm_rate IS NOT NULL
GROUP BY ship_type, weather_conditions
