WITH sides AS (
    SELECT column_name, value, CASE WHEN isfinite(value) THEN value END AS old, NULL AS new
    FROM $numeric_values(stored_facts)
    UNION ALL
    SELECT column_name, value, NULL, CASE WHEN isfinite(value) THEN value END FROM $numeric_values(voyages)
), gaps AS (
    SELECT *, abs(count(old) OVER up_to / nullif(count(old) OVER whole, 0)
                  - count(new) OVER up_to / nullif(count(new) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(old) AS stored_n, count(new) AS incoming_n, avg(old) AS stored_mean,
       avg(new) AS incoming_mean, max(gap) AS max_gap
FROM gaps
GROUP BY column_name
