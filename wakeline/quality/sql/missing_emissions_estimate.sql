WITH donors AS $measured(voyages), methods AS (
    SELECT *, CASE WHEN isfinite(fuel_consumption) AND fuel_consumption >= 0 AND per_litre IS NOT NULL THEN 'fuel'
                   WHEN isfinite(distance) AND distance > 0 AND per_mile IS NOT NULL THEN 'distance'
                   ELSE 'none' END AS method
    FROM $without_nan(voyages)
    LEFT JOIN (SELECT fuel_type, sum(co2_emissions) / sum(fuel_consumption) AS per_litre FROM donors GROUP BY fuel_type)
         USING (fuel_type)
    LEFT JOIN (SELECT ship_id, sum(co2_emissions) / sum(distance) AS per_mile FROM donors GROUP BY ship_id)
         USING (ship_id)
    WHERE co2_emissions IS NULL
)
SELECT src_seq, method,
       CASE method WHEN 'fuel' THEN fuel_consumption * per_litre WHEN 'distance' THEN distance * per_mile END
       AS estimated_co2
FROM methods
