WITH logged AS (
    SELECT DISTINCT *, isfinite(distance) AND isfinite(deadweight_tonnes) AND isfinite(co2_emissions)
                       AND distance > 0 AND deadweight_tonnes > 0 AND co2_emissions >= 0 AS counted
    FROM passage_logs WHERE ship_id IS NOT NULL
)
SELECT ship_id, year(sailed_at)::INT AS sail_year, count(*) FILTER (counted) AS passages,
       count(*) - passages AS skipped, sum(co2_emissions) FILTER (counted) / 1000 AS co2_tonnes,
       sum(deadweight_tonnes * distance) FILTER (counted) AS capacity_miles,
       1000000 * co2_tonnes / capacity_miles AS intensity
FROM logged
GROUP BY ship_id, sail_year
