-- The input's fixes with the miles from the fix before on the same track, from the chord between unit vectors.
SELECT *, lag(reported_at) OVER along AS left_at,
       CASE WHEN left_at IS NOT NULL
            THEN 2 * 3440.065 * asin(least(1, list_distance(point, lag(point) OVER along) / 2)) END AS miles
FROM (
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] AS point
    FROM $input
)
WINDOW along AS (PARTITION BY track ORDER BY reported_at)
