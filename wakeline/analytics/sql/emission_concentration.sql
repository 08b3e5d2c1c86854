WITH emitters AS (
    SELECT ship_id, round(sum(co2_emissions), 2) AS co2_emissions
    FROM $measured(stored_facts) WHERE ship_id IS NOT NULL GROUP BY ship_id
)
SELECT ship_id, row_number() OVER ranking AS place, co2_emissions, co2_emissions / sum(co2_emissions) OVER () AS share,
       sum(co2_emissions) OVER ranking / sum(co2_emissions) OVER () AS cumulative_share
FROM emitters
WINDOW ranking AS (ORDER BY co2_emissions DESC, ship_id)
