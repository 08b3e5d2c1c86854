SELECT src_seq, (SELECT coalesce(max(id), 0) FROM stored_facts) + row_number() OVER (ORDER BY src_seq) AS id
FROM voyages
