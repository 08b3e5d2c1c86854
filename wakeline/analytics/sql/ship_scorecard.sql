WITH facts AS $measured(stored_facts), totals AS (
    SELECT ship_id, count(*) AS facts, count(DISTINCT route_id) AS routes, sum(distance) AS distance,
           sum(fuel_consumption) AS fuel_consumption, sum(co2_emissions) AS co2_emissions
    FROM facts GROUP BY ship_id
), main_routes AS (
    SELECT ship_id, route_id AS main_route FROM facts WHERE route_id IS NOT NULL GROUP BY ship_id, route_id
    QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY count(*) DESC, route_id) = 1
)
SELECT ship_id, ship_type, coalesce(facts, 0) AS facts, coalesce(routes, 0) AS routes, distance,
       fuel_per_nm, co2_per_nm, eff_grade, co2_grade, main_route
FROM stored_ships LEFT JOIN $graded(totals) USING (ship_id) LEFT JOIN main_routes USING (ship_id)
