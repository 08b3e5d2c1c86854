WITH judged AS (
    SELECT *, CASE
        WHEN is_header THEN CASE WHEN place IS NULL THEN 'missing_column' END
        WHEN bool_or(place IS NULL) OVER (PARTITION BY file_name) THEN NULL
        WHEN too_long THEN 'too_many_fields'
        WHEN is_measure AND NOT regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'bad_number'
    END AS fault
    FROM $csv_cells
)
SELECT file_name, line_no, fault,
       CASE WHEN fault <> 'too_many_fields' THEN arg_min(column_name, position) END AS column_name, line
FROM judged
WHERE fault IS NOT NULL
GROUP BY file_name, line_no, fault, line
