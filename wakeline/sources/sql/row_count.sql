WITH lines AS (
    SELECT *, line <> '' AND line_no > min(line_no) OVER (PARTITION BY file_name) AS is_record
    FROM voyage_csv_lines
), files AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (is_record) AS records,
           file_name NOT IN (SELECT file_name FROM $csv_fault_report) AS accepted
    FROM lines
    GROUP BY file_name
)
SELECT *, CASE WHEN accepted THEN records ELSE 0 END AS extracted_rows FROM files
