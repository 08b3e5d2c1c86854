WITH passages AS (
    SELECT DISTINCT * FROM passage_logs
), tracks AS (
    SELECT passage_id AS track, f.*
    FROM passages AS p JOIN $kept_fixes AS f ON f.ship_id = p.ship_id AND reported_at BETWEEN sailed_at AND arrived_at
), marked AS (
    SELECT track, reported_at, latitude, longitude,
           coalesce(jump, true) AND coalesce(lead(jump) OVER (PARTITION BY track ORDER BY reported_at), true) AS faulty
    FROM (SELECT *, miles * 3600 > 50 * epoch(reported_at - left_at) AS jump FROM $track_legs(tracks))
), sound AS (
    SELECT * FROM marked WHERE NOT faulty
), clean AS (
    SELECT track, sum(miles) AS miles, epoch(max(reported_at) - min(reported_at)) AS heard,
           bool_or(miles * 3600 > 50 * epoch(reported_at - left_at)) AS jumps
    FROM $track_legs(sound) GROUP BY track
)
SELECT passage_id, fixes, faulty_fixes, coalesce(miles, 0) AS clean_distance,
       coalesce(heard / epoch(arrived_at - sailed_at), 0) AS coverage,
       CASE WHEN NOT coalesce(isfinite(distance) AND distance > 0, false) THEN 'suspect_log'
            WHEN coverage < 0.5 OR jumps THEN 'undecided'
            WHEN clean_distance / (coverage * distance) NOT BETWEEN 0.8 AND 1.25 THEN 'suspect_log'
            WHEN faulty_fixes > 0 THEN 'faulty_fixes' ELSE 'sound' END AS verdict
FROM (SELECT track, count(*) AS fixes, count(*) FILTER (faulty) AS faulty_fixes FROM marked GROUP BY track)
LEFT JOIN clean USING (track) JOIN passages ON passage_id = track
WHERE fixes >= 2
