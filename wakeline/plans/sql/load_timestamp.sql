SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS facts, created_at IS NOT NULL AS stamped
FROM stored_facts GROUP BY created_at
UNION ALL
SELECT min(id), max(id), count(*), true FROM $fact_serial_id HAVING count(*) > 0
