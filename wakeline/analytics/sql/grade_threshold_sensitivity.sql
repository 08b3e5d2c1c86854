WITH scenarios AS (
    SELECT *, unnest(range(80, 121, 5))::INT AS "percent"
    FROM (VALUES ('fuel_per_nm', 21.1e0, 34.2e0), ('co2_per_nm', 58.6e0, 95e0)) AS thresholds(kpi, low, high)
), grades AS (
    SELECT kpi, "percent", src_seq, ship_id, CASE kpi WHEN 'fuel_per_nm' THEN fuel_per_nm ELSE co2_per_nm END AS x,
           CASE WHEN x < low * ("percent" / 100) THEN 'A' WHEN x < high * ("percent" / 100) THEN 'B' ELSE 'C' END
           AS scaled,
           CASE kpi WHEN 'fuel_per_nm' THEN eff_grade ELSE co2_grade END AS usual
    FROM scenarios LEFT JOIN $graded(voyages) ON true
)
SELECT kpi, "percent", count(src_seq) FILTER (scaled = 'A') AS grade_a, count(src_seq) FILTER (scaled = 'B') AS grade_b,
       count(src_seq) FILTER (scaled = 'C') AS grade_c, count(src_seq) FILTER (scaled <> usual) AS changed,
       count(DISTINCT ship_id) FILTER (scaled <> usual) AS ships_changed
FROM grades
GROUP BY kpi, "percent"
