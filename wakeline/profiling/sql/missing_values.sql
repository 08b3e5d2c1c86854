WITH cleaned AS $without_nan($input)
SELECT column_name, c.position, CASE WHEN is_measure THEN 'double' ELSE 'string' END AS data_type,
       non_null, table_rows - non_null AS nulls
FROM $source_columns AS c JOIN $column_fill(cleaned) USING (column_name)
