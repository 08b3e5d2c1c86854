SELECT * FROM $fuel_means(voyages)
