-- uses: stg_fundamentals
SELECT sector, ticker, row_number() OVER (PARTITION BY sector ORDER BY ticker) AS place,
       count(*) AS row_count
FROM stg_fundamentals
GROUP BY sector, ticker
