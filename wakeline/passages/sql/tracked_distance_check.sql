WITH tracks AS (
    SELECT passage_id AS track, distance, f.*
    FROM (SELECT DISTINCT * FROM passage_logs WHERE arrived_at > sailed_at) AS p
    JOIN $kept_fixes AS f ON f.ship_id = p.ship_id AND reported_at BETWEEN sailed_at AND arrived_at
)
SELECT track AS passage_id, count(*) AS fixes, sum(miles) AS tracked_distance, distance AS logged_distance,
       CASE WHEN isfinite(distance) AND distance > 0 THEN sum(miles) / distance END AS distance_ratio
FROM $track_legs(tracks)
GROUP BY track, distance
HAVING count(*) >= 2
