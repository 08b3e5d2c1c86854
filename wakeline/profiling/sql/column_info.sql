SELECT * FROM $missing_values(voyages)
