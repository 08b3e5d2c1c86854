SELECT src_seq, co2_per_nm, co2_grade FROM $graded(voyages)
