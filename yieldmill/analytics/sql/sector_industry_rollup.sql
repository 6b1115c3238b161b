-- uses: listed_sectors, newest_snapshots
SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector'
           ELSE 'currency' END
           AS group_level,
       currency, sector, industry, count(*) AS company_count,
       sum(market_cap) FILTER (market_cap > 0) AS market_cap,
       sum(market_cap * dividend_yield) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0 AND dividend_yield IS NOT NULL)
           AS weighted_yield_pct,
       median(trailing_pe) AS median_pe
FROM listed_sectors
JOIN (SELECT * EXCLUDE (sector) FROM newest_snapshots) USING (ticker)
GROUP BY currency, ROLLUP (sector, industry)
