-- The input rows with both KPIs and their grades.
SELECT *,
       CASE WHEN fuel_per_nm < 21.1e0 THEN 'A' WHEN fuel_per_nm < 34.2e0 THEN 'B' ELSE 'C' END AS eff_grade,
       CASE WHEN co2_per_nm < 58.6e0 THEN 'A' WHEN co2_per_nm < 95e0 THEN 'B' ELSE 'C' END AS co2_grade
FROM (
    SELECT *,
           nullif(CASE WHEN distance = 0 THEN fuel_consumption * 'inf'::DOUBLE
                       ELSE fuel_consumption / distance END, 'nan'::DOUBLE) AS fuel_per_nm,
           nullif(CASE WHEN distance = 0 THEN co2_emissions * 'inf'::DOUBLE
                       ELSE co2_emissions / distance END, 'nan'::DOUBLE) AS co2_per_nm
    FROM $input
)
