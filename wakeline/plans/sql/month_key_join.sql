SELECT src_seq, month, month_id FROM $month_keyed(voyages)
