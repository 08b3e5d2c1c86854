WITH records AS (
    SELECT file_name, line_no, map(list(column_name), list(text)) AS cell
    FROM $csv_cells
    WHERE NOT is_header AND file_name NOT IN (SELECT file_name FROM $csv_fault_report)
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS src_seq,
       cell['ship_id'] AS ship_id, cell['ship_type'] AS ship_type, cell['route_id'] AS route_id,
       cell['month'] AS month, cell['distance']::DOUBLE AS distance, cell['fuel_type'] AS fuel_type,
       cell['fuel_consumption']::DOUBLE AS fuel_consumption, cell['co2_emissions']::DOUBLE AS co2_emissions,
       cell['weather_conditions'] AS weather_conditions, cell['engine_efficiency']::DOUBLE AS engine_efficiency
FROM records
