SELECT src_seq, co2_emissions, distance, co2_per_nm FROM $graded(voyages)
