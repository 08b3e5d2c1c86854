SELECT column_name, nulls FROM $missing_values(voyages)
