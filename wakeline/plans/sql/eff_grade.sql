SELECT src_seq, fuel_per_nm, eff_grade FROM $graded(voyages)
