SELECT src_seq, month, month_num FROM voyages LEFT JOIN $calendar USING (month)
