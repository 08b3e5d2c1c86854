SELECT id, route_id, ship_type, fuel_per_nm, count(*) OVER (PARTITION BY route_id, ship_type) AS peers,
       rank() OVER ranking AS peer_rank, percent_rank() OVER ranking AS percentile
FROM $measured(stored_facts) JOIN stored_ships USING (ship_id)
WHERE route_id IS NOT NULL AND ship_type IS NOT NULL
WINDOW ranking AS (PARTITION BY route_id, ship_type ORDER BY fuel_per_nm)
