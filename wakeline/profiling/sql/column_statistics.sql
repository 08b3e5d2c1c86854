SELECT column_name, count(x) AS n, count(*) FILTER (isinf(value)) AS infinite, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM $numeric_values($input))
GROUP BY column_name
