-- uses: accepted_sectors
WITH known AS (
    SELECT 'ticker' AS column_name, ticker AS name FROM raw_fundamentals
    UNION SELECT 'sector', sector FROM accepted_sectors
),
listed AS (
    SELECT 'ticker' AS column_name, ticker, ticker AS listed_as FROM companies
    UNION SELECT 'sector', ticker, sector FROM companies
)
SELECT column_name, ticker, listed_as, min(name) AS suggestion
FROM listed JOIN known USING (column_name)
WHERE upper(regexp_replace(listed_as, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    = upper(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
GROUP BY column_name, ticker, listed_as
HAVING count(*) = 1 AND suggestion <> listed_as
