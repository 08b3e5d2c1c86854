WITH emitters AS (
    SELECT route_id, ship_id, count(*) AS facts, round(sum(co2_emissions), 2) AS co2_emissions
    FROM $measured(stored_facts)
    WHERE route_id IS NOT NULL AND ship_id IS NOT NULL
    GROUP BY route_id, ship_id
)
SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY co2_emissions DESC, ship_id)::INT AS place,
       ship_id, facts, co2_emissions, co2_emissions / sum(co2_emissions) OVER (PARTITION BY route_id) AS route_share
FROM emitters
QUALIFY place <= 5
