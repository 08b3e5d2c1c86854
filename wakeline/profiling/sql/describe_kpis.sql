SELECT * FROM $column_statistics(voyages)
