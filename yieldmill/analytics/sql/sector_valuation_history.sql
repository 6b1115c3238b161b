-- uses: listed_sectors
WITH quarterly AS (
    SELECT DISTINCT ON (ticker, quarter_start)
           * EXCLUDE (sector), date_trunc('quarter', extracted_at)::DATE AS quarter_start
    FROM fundamentals_history
    ORDER BY extracted_at DESC
),
quarters AS (
    SELECT sector, quarter_start, count(*) AS company_count, median(trailing_pe) AS median_pe,
           median(enterprise_to_ebitda) AS median_ev_ebitda, avg(dividend_yield) AS avg_yield_pct
    FROM quarterly JOIN listed_sectors USING (ticker)
    GROUP BY ALL
)
SELECT own.*, earlier.median_pe AS previous_median_pe
FROM quarters AS own
LEFT JOIN quarters AS earlier ON earlier.sector = own.sector
                             AND earlier.quarter_start + INTERVAL 3 MONTH = own.quarter_start
