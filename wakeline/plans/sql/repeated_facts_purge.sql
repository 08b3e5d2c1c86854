SELECT id, ship_id, created_at, first(id) OVER alike AS kept_id
FROM $without_nan(stored_facts)
WHERE created_at IS NOT NULL
WINDOW alike AS (
    PARTITION BY ship_id, route_id, month_id,
                 distance, fuel_consumption, co2_emissions, weather_conditions, engine_efficiency
    ORDER BY created_at, id
)
QUALIFY created_at > first(created_at) OVER alike
