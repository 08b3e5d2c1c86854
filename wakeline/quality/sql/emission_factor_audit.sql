WITH factors AS (
    SELECT *, co2_emissions / fuel_consumption AS factor, median(factor) OVER (PARTITION BY fuel_type) AS median_factor
    FROM voyages
    WHERE fuel_type IS NOT NULL AND isfinite(fuel_consumption) AND isfinite(co2_emissions)
      AND fuel_consumption > 0 AND co2_emissions > 0
)
SELECT src_seq, ship_id, fuel_type, factor, median_factor, fuel_consumption * median_factor AS expected_co2
FROM factors
WHERE factor / median_factor < 0.9e0 OR factor / median_factor > 1.1e0
