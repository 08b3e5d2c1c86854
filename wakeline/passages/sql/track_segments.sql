WITH tracks AS (
    SELECT *, ship_id AS track, if(speed_knots < 0.5, 'stopped', 'under_way') AS state
    FROM position_reports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND isfinite(speed_knots) AND speed_knots >= 0
    QUALIFY row_number() OVER (
        PARTITION BY ship_id, reported_at ORDER BY received_at, latitude, longitude, speed_knots) = 1
), legs AS (
    SELECT *, epoch(reported_at - left_at) / 3600 AS leg_hours,
           coalesce(state = lag(state) OVER (PARTITION BY track ORDER BY reported_at) AND leg_hours <= 6, false) AS goes_on
    FROM $track_legs(tracks)
)
SELECT ship_id, min(reported_at) AS started_at, max(reported_at) AS ended_at, state, count(*) AS fixes,
       arg_min(latitude, reported_at) AS latitude, arg_min(longitude, reported_at) AS longitude,
       sum(if(goes_on AND miles <= 50 * leg_hours, miles, 0)) AS distance
FROM (SELECT *, count_if(NOT goes_on) OVER (PARTITION BY track ORDER BY reported_at) AS segment FROM legs)
GROUP BY ship_id, segment, state
