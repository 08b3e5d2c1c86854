SELECT ship_id, reported_at, latitude, longitude
FROM position_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY ship_id, reported_at ORDER BY received_at, latitude, longitude) = 1
