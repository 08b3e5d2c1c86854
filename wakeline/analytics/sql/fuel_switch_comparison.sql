WITH rates AS (
    SELECT ship_id, route_id, fuel_type, sum(fuel_consumption) / sum(distance) AS fuel_rate,
           sum(co2_emissions) / sum(distance) AS co2_rate
    FROM $measured(voyages) GROUP BY ALL
)
SELECT a.fuel_type AS fuel_a, b.fuel_type AS fuel_b, count(*) AS matches, count(DISTINCT ship_id) AS ships,
       geomean(b.fuel_rate / a.fuel_rate) AS fuel_ratio, geomean(b.co2_rate / a.co2_rate) AS co2_ratio
FROM rates AS a JOIN rates AS b USING (ship_id, route_id)
WHERE a.fuel_type < b.fuel_type
GROUP BY a.fuel_type, b.fuel_type
