WITH facts AS (
    SELECT * EXCLUDE (created_at), NULL AS fuel_per_nm, NULL AS co2_per_nm, NULL AS eff_grade, NULL AS co2_grade,
           created_at
    FROM $without_nan(stored_facts)
), filled AS (
    SELECT 'ship_dimension' AS table_name, * FROM $column_fill(stored_ships)
    UNION ALL SELECT 'route_dimension', * FROM $column_fill(stored_routes)
    UNION ALL SELECT 'month_dimension', * FROM $column_fill(stored_months)
    UNION ALL SELECT 'fuel_fact', * FROM $column_fill(facts)
)
SELECT table_name, column_name, position, max_length, position = 1 AS is_key, table_rows, non_null
FROM filled LEFT JOIN $text_widths USING (column_name)
