SELECT fuel_type, count(*) AS records, count(fuel_per_nm) AS fuel_n, count(co2_per_nm) AS co2_n,
       nullif(avg(fuel_per_nm), 'nan'::DOUBLE) AS mean_fuel_per_nm,
       nullif(avg(co2_per_nm), 'nan'::DOUBLE) AS mean_co2_per_nm
FROM $graded($input)
WHERE fuel_type IS NOT NULL
GROUP BY fuel_type
