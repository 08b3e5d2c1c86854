SELECT month, min(src_seq) AS first_seq FROM voyages GROUP BY month
