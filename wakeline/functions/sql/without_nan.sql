-- The input rows with null in place of NaN.
SELECT * REPLACE (
    nullif(distance, 'nan'::DOUBLE) AS distance,
    nullif(fuel_consumption, 'nan'::DOUBLE) AS fuel_consumption,
    nullif(co2_emissions, 'nan'::DOUBLE) AS co2_emissions,
    nullif(engine_efficiency, 'nan'::DOUBLE) AS engine_efficiency
)
FROM $input
