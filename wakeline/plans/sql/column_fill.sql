-- Position and number of values of each column of the input, and its number of rows.
SELECT column_name, row_number() OVER ()::INT AS position, (SELECT count(*) FROM $input) AS table_rows, non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM $input) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
