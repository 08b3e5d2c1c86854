WITH tracks AS (SELECT *, ship_id AS track FROM $kept_fixes)
SELECT ship_id, left_at, reported_at, miles, miles * 3600 / epoch(reported_at - left_at) AS knots
FROM $track_legs(tracks)
WHERE knots > 50
