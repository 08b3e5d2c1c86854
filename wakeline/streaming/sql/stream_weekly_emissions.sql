WITH windowed AS (
    SELECT delivered_at::DATE - unnest(range(7))::INT AS window_start, s.ship_type, distance, co2_emissions
    FROM $measured(voyages) LEFT JOIN stored_ships AS s USING (ship_id)
)
SELECT window_start, ship_type, count(*) AS records, sum(distance) AS distance, sum(co2_emissions) AS co2_emissions,
       sum(co2_emissions) / sum(distance) AS co2_per_nm
FROM windowed
GROUP BY window_start, ship_type
