SELECT src_seq, ship_id, distance, fuel_consumption, fuel_per_nm, co2_per_nm FROM $graded(voyages)
