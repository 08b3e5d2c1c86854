WITH spellings AS (
    SELECT column_name, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS records
    FROM $label_values WHERE spelling IS NOT NULL GROUP BY column_name, spelling
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, folded ORDER BY records DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
