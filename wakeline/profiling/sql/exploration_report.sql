WITH records AS MATERIALIZED $csv_scan
SELECT 'missing' AS section, column_name AS item, unnest(['nulls', 'non_null']) AS statistic,
       unnest([nulls, non_null])::DOUBLE AS value
FROM $missing_values(records)
UNION ALL
SELECT 'describe', column_name, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n, mean, std, min_value, p25, p50, p75, max_value])
FROM $column_statistics(records)
UNION ALL
SELECT 'fuel_means', fuel_type, unnest(['fuel_per_nm', 'co2_per_nm']), unnest([mean_fuel_per_nm, mean_co2_per_nm])
FROM $fuel_means(records)
