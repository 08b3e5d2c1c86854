-- One row per input row and measure or KPI. Each column also gets a null, so that none is ever absent.
SELECT unnest(['distance', 'fuel_consumption', 'co2_emissions', 'engine_efficiency', 'fuel_per_nm', 'co2_per_nm'])
       AS column_name,
       unnest([distance, fuel_consumption, co2_emissions, engine_efficiency, fuel_per_nm, co2_per_nm]) AS value
FROM (SELECT * FROM $graded($input) UNION ALL BY NAME SELECT NULL AS distance)
