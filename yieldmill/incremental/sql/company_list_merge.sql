-- uses: seed_load
WITH entries AS (
    SELECT DISTINCT ON (line_no IS NULL, ticker) *
    FROM (SELECT * FROM companies UNION ALL BY NAME SELECT * FROM seed_load)
    WHERE ticker IS NOT NULL
    ORDER BY consecutive_years DESC, sector DESC, company_name DESC
)
SELECT ticker,
       CASE WHEN was.ticker IS NULL THEN 'added'
            WHEN now.ticker IS NULL THEN 'removed'
            WHEN was.company_name IS DISTINCT FROM now.company_name
              OR was.sector IS DISTINCT FROM now.sector
              OR was.consecutive_years IS DISTINCT FROM now.consecutive_years THEN 'changed'
            ELSE 'same' END AS change_kind,
       if(now.ticker IS NULL, was.company_name, now.company_name) AS company_name,
       if(now.ticker IS NULL, was.sector, now.sector) AS sector,
       if(now.ticker IS NULL, was.consecutive_years, now.consecutive_years) AS consecutive_years,
       was.sector AS previous_sector, was.consecutive_years AS previous_years,
       now.ticker IS NOT NULL AS is_active
FROM (SELECT * FROM entries WHERE line_no IS NULL) AS was
FULL JOIN (SELECT * FROM entries WHERE line_no IS NOT NULL) AS now USING (ticker)
