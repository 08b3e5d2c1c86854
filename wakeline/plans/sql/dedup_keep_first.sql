SELECT ship_id, ship_type, fuel_type FROM voyages QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY src_seq) = 1
