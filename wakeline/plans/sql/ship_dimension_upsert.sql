WITH latest AS (
    SELECT ship_id,
           last(ship_type ORDER BY src_seq) FILTER (ship_type IS NOT NULL) AS ship_type,
           last(fuel_type ORDER BY src_seq) FILTER (fuel_type IS NOT NULL) AS fuel_type
    FROM voyages WHERE ship_id IS NOT NULL GROUP BY ship_id
)
SELECT coalesce(s.ship_id, l.ship_id) AS ship_id, coalesce(l.ship_type, s.ship_type) AS ship_type,
       coalesce(l.fuel_type, s.fuel_type) AS fuel_type,
       CASE WHEN s.ship_id IS NULL THEN 'inserted'
            WHEN coalesce(l.ship_type, s.ship_type) IS DISTINCT FROM s.ship_type
              OR coalesce(l.fuel_type, s.fuel_type) IS DISTINCT FROM s.fuel_type THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored_ships AS s FULL JOIN latest AS l ON s.ship_id = l.ship_id
