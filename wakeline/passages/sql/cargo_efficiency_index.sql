WITH usable AS (
    SELECT DISTINCT * FROM passage_logs
    WHERE ship_id IS NOT NULL AND isfinite(distance) AND isfinite(co2_emissions) AND isfinite(cargo_tonnes)
      AND distance > 0 AND co2_emissions >= 0 AND cargo_tonnes >= 0
), charged AS (
    SELECT *, first_value(CASE WHEN cargo_tonnes > 0 THEN passage_id END IGNORE NULLS) OVER (
        PARTITION BY ship_id ORDER BY sailed_at, passage_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS laden_id
    FROM usable
)
SELECT laden_id AS passage_id, ship_id, count(*) - 1 AS empty_legs, sum(co2_emissions) AS co2_emissions,
       sum(cargo_tonnes * distance) AS tonne_miles, 1000 * sum(co2_emissions) / tonne_miles AS efficiency_index
FROM charged
WHERE laden_id IS NOT NULL
GROUP BY laden_id, ship_id
