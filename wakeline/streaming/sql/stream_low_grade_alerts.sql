WITH runs AS (
    SELECT *, count(*) FILTER (eff_grade <> 'C') OVER (PARTITION BY ship_id ORDER BY src_seq) AS run
    FROM $graded(voyages) WHERE ship_id IS NOT NULL
)
SELECT src_seq AS alert_seq, ship_id, first(src_seq) OVER in_run AS first_seq, delivered_at
FROM runs
WHERE eff_grade = 'C'
WINDOW in_run AS (PARTITION BY ship_id, run ORDER BY src_seq)
QUALIFY row_number() OVER in_run = 3
