SELECT DISTINCT route_id FROM voyages
