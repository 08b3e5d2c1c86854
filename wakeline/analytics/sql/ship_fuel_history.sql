WITH islands AS (
    SELECT ship_id, fuel_type, src_seq,
           row_number() OVER (PARTITION BY ship_id ORDER BY src_seq)
           - row_number() OVER (PARTITION BY ship_id, fuel_type ORDER BY src_seq) AS island
    FROM voyages
    WHERE ship_id IS NOT NULL AND fuel_type IS NOT NULL
)
SELECT ship_id, row_number() OVER runs AS version, fuel_type, min(src_seq) AS valid_from,
       lead(min(src_seq)) OVER runs AS valid_to, count(*) AS records
FROM islands
GROUP BY ship_id, fuel_type, island
WINDOW runs AS (PARTITION BY ship_id ORDER BY min(src_seq))
