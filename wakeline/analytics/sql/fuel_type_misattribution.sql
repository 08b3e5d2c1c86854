SELECT d.fuel_type AS dimension_fuel, v.fuel_type AS reported_fuel, count(*) AS records,
       count(DISTINCT ship_id) AS ships, sum(v.co2_emissions) AS co2_emissions,
       sum(v.co2_emissions) / sum(sum(v.co2_emissions)) OVER (PARTITION BY v.fuel_type) AS share
FROM $measured(voyages) AS v JOIN $dedup_keep_first AS d USING (ship_id)
GROUP BY d.fuel_type, v.fuel_type
