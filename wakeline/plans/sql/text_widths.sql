SELECT * FROM (
    VALUES ('ship_id', 50), ('ship_type', 100), ('route_id', 50), ('month', 20), ('fuel_type', 100),
           ('weather_conditions', 50), ('eff_grade', 1), ('co2_grade', 1)
) AS widths(column_name, max_length)
