SELECT src_seq, ship_id, fuel_per_nm, count(*) OVER history::INT AS prior_records,
       sum(fuel_consumption) OVER history / sum(distance) OVER history AS prior_fuel_per_nm,
       fuel_per_nm / prior_fuel_per_nm AS vs_prior
FROM $measured(voyages)
WHERE ship_id IS NOT NULL
WINDOW history AS (PARTITION BY ship_id ORDER BY src_seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
