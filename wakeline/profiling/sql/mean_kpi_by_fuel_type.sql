SELECT fuel_type, mean_fuel_per_nm, mean_co2_per_nm FROM $fuel_means(voyages)
