-- uses: stg_fundamentals, accepted_sectors
SELECT sector, count(*) AS row_count
FROM stg_fundamentals
WHERE sector NOT IN (SELECT sector FROM accepted_sectors)
GROUP BY sector
