SELECT src_seq, column_name, length(rtrim(spelling, ' '))::INT AS value_length, max_length
FROM $label_values JOIN $text_widths USING (column_name)
WHERE value_length > max_length
