SELECT row_number() OVER (ORDER BY first_seq)::INT AS month_id, month, month_num
FROM $months_first_seen LEFT JOIN $calendar USING (month)
