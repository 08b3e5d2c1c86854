WITH uses AS (
    SELECT 'ship' AS kind, ship_id AS spelling, 0 AS facts FROM stored_ships
    UNION ALL SELECT 'ship', ship_id, 1 FROM stored_facts
    UNION ALL SELECT 'route', route_id, 0 FROM stored_routes
    UNION ALL SELECT 'route', route_id, 1 FROM stored_facts
), spellings AS (
    SELECT kind, spelling, first(spelling) OVER (
        PARTITION BY kind, lower(trim(spelling, ' ')) ORDER BY min(facts), sum(facts) DESC, spelling) AS survivor
    FROM uses GROUP BY kind, spelling
), month_keys AS (
    SELECT month_id, if(month IS NULL, month_id, first(month_id) OVER (
        PARTITION BY lower(trim(month, ' ')) ORDER BY month_num IS NULL, month_id)) AS survivor
    FROM stored_months
), ships AS (
    SELECT * FROM stored_ships UNION ALL SELECT * FROM $dedup_keep_first ANTI JOIN stored_ships USING (ship_id)
)
SELECT id, s.survivor AS ship_id, ship_type, fuel_type, r.survivor AS route_id,
       coalesce(m.survivor, f.month_id) AS month_id, month, month_num,
       coalesce(s.survivor != f.ship_id OR r.survivor != f.route_id OR m.survivor != f.month_id, false) AS repointed
FROM stored_facts AS f
LEFT JOIN spellings AS s ON s.kind = 'ship' AND s.spelling = f.ship_id
LEFT JOIN spellings AS r ON r.kind = 'route' AND r.spelling = f.route_id
LEFT JOIN month_keys AS m ON m.month_id = f.month_id
LEFT JOIN ships ON ships.ship_id = s.survivor
LEFT JOIN stored_months ON stored_months.month_id = m.survivor
