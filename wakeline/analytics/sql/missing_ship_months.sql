WITH reported AS (SELECT DISTINCT ship_id, month_num FROM stored_facts JOIN stored_months USING (month_id)), gaps AS (
    SELECT ship_id, month_num FROM stored_ships, stored_months WHERE month_num IS NOT NULL
    EXCEPT SELECT * FROM reported
)
SELECT *, (SELECT max(r.month_num) FROM reported AS r WHERE r.ship_id = g.ship_id AND r.month_num < g.month_num)
          AS last_reported
FROM gaps AS g
