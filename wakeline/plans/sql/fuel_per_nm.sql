SELECT src_seq, fuel_consumption, distance, fuel_per_nm FROM $graded(voyages)
