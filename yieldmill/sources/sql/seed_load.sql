WITH split AS (
    SELECT line_no, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM company_list_lines
),
unquoted AS (
    SELECT line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN written] AS fields
    FROM split
    WHERE len(written) = 4 AND array_to_string(written, ',') = line_text
)
SELECT line_no, fields[1] AS ticker, fields[2] AS company_name, fields[3] AS sector,
       try_cast(fields[4] AS INTEGER) AS consecutive_years
FROM unquoted
WHERE fields[4] IS NULL
   OR (regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL)
