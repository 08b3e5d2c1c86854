WITH kpis AS (
    SELECT ship_type, unnest(['fuel_per_nm', 'co2_per_nm']) AS kpi, unnest([fuel_per_nm, co2_per_nm]) AS value
    FROM $measured(voyages)
), members AS (
    SELECT * FROM kpis WHERE ship_type IS NOT NULL UNION ALL SELECT NULL, kpi, value FROM kpis
), cuts AS (
    SELECT kpi, ship_type, list(value ORDER BY value)[ceil(count(*) / 4)::BIGINT] AS cut_a,
           list(value ORDER BY value)[ceil(3 * count(*) / 4)::BIGINT] AS cut_b
    FROM members GROUP BY kpi, ship_type
)
SELECT c.kpi, c.ship_type, count(*) AS records, cut_a, cut_b, count(*) FILTER (value < cut_a) AS grade_a,
       count(*) FILTER (value >= cut_a AND value < cut_b) AS grade_b, count(*) FILTER (value >= cut_b) AS grade_c
FROM members AS m JOIN cuts AS c ON m.kpi = c.kpi AND m.ship_type IS NOT DISTINCT FROM c.ship_type
GROUP BY c.kpi, c.ship_type, cut_a, cut_b
