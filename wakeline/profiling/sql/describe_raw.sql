SELECT * EXCLUDE (infinite) FROM $column_statistics(voyages) WHERE column_name NOT IN ('fuel_per_nm', 'co2_per_nm')
