-- All columns of the added facts but the load time.
WITH unseen AS (
    SELECT * FROM $months_first_seen AS seen ANTI JOIN stored_months AS s ON seen.month IS NOT DISTINCT FROM s.month
), month_keys AS (
    SELECT month, min(month_id) AS month_id FROM stored_months GROUP BY month
    UNION ALL
    SELECT month, row_number() OVER (ORDER BY first_seq) + coalesce(
        greatest((SELECT max(month_id) FROM stored_months), (SELECT max(month_id) FROM stored_facts)), 0)
    FROM unseen
)
SELECT id, ship_id, route_id, month_id,
       distance, fuel_consumption, co2_emissions, weather_conditions, engine_efficiency,
       fuel_per_nm, co2_per_nm, eff_grade, co2_grade
FROM $graded(voyages) AS v
JOIN $fact_serial_id USING (src_seq)
JOIN month_keys AS m ON v.month IS NOT DISTINCT FROM m.month
