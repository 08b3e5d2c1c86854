WITH stacked AS (
    SELECT src_seq, unnest(range(6)) AS position,
           unnest(['distance', 'fuel_consumption', 'co2_emissions', 'engine_efficiency', 'fuel_per_nm', 'co2_per_nm'])
           AS name,
           unnest([distance, fuel_consumption, co2_emissions, engine_efficiency, fuel_per_nm, co2_per_nm]) AS value
    FROM (SELECT * FROM $measured(voyages) WHERE isfinite(engine_efficiency) UNION ALL BY NAME SELECT NULL AS src_seq)
), ranked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN
              rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2
              END AS mean_rank
    FROM stacked
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value) AS n,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'nan'::DOUBLE) AS spearman
FROM ranked AS a JOIN ranked AS b ON a.src_seq IS NOT DISTINCT FROM b.src_seq AND a.position < b.position
GROUP BY a.name, b.name
