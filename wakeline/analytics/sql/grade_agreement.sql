SELECT ship_type, eff_grade, co2_grade, count(*) AS facts,
       count(*) FILTER (fuel_per_nm IS NULL OR co2_per_nm IS NULL OR isinf(fuel_per_nm) OR isinf(co2_per_nm))
       AS unmeasured,
       count(*) / sum(count(*)) OVER (PARTITION BY ship_type) AS share
FROM $graded(stored_facts) LEFT JOIN stored_ships USING (ship_id)
GROUP BY ship_type, eff_grade, co2_grade
