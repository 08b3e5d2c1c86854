SELECT DISTINCT ship_id, ship_type, fuel_type FROM voyages
