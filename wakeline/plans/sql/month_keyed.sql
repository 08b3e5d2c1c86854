-- The graded input rows, with their month labels numbered by first appearance.
SELECT *, dense_rank() OVER (ORDER BY first_seq)::INT AS month_id
FROM (SELECT *, min(src_seq) OVER (PARTITION BY month) AS first_seq FROM $graded($input))
