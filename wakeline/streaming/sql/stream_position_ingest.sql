SELECT ship_id, count(*) AS fixes, min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
       arg_max(latitude, reported_at) AS latitude, arg_max(longitude, reported_at) AS longitude
FROM $kept_fixes
GROUP BY ship_id
