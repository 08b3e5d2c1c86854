-- Every non-empty line with each of the ten columns: where the header has it, and its text there.
WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(
                CASE WHEN is_header THEN ltrim(line, chr(65279)) ELSE line END || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM voyage_csv_lines
), placed AS (
    SELECT l.file_name, l.line_no, l.line, l.is_header, c.*, len(l.fields) > len(h.fields) AS too_long,
           list_position(h.fields, replace(c.column_name, 'co2', 'CO2')) AS place, l.fields[place] AS field
    FROM split AS l JOIN split AS h ON h.file_name = l.file_name AND h.is_header, $source_columns AS c
    WHERE l.is_header OR l.line <> ''
)
SELECT * EXCLUDE (field),
       CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN field END AS text
FROM placed
