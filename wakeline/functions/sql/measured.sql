-- The graded input rows whose distance, fuel and CO2 are all finite and above zero.
SELECT * FROM $graded($input)
WHERE isfinite(distance) AND isfinite(fuel_consumption) AND isfinite(co2_emissions)
  AND distance > 0 AND fuel_consumption > 0 AND co2_emissions > 0
