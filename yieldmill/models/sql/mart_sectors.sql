-- uses: company_figures, sector_members
-- The size and the ticker list restate the members table. All other figures count every staged
-- row, repeats included.
WITH rosters AS (
    SELECT sector,
           max(place) AS company_count,
           string_agg(ticker || repeat(', ' || ticker, row_count - 1), ', ' ORDER BY place)
               AS tickers
    FROM sector_members
    GROUP BY sector
)
SELECT rosters.sector,
       company_count,
       round(avg(consecutive_years), 1) AS avg_consecutive_years,
       min(consecutive_years) AS min_consecutive_years,
       max(consecutive_years) AS max_consecutive_years,
       round(median(trailing_pe), 2) AS median_trailing_pe,
       round(median(ev_to_ebitda), 2) AS median_ev_ebitda,
       round(median(payout_ratio) * 100, 2) AS median_payout_ratio_pct,
       round(avg(current_dividend_yield) * 100, 3) AS avg_yield_pct,
       round(min(current_dividend_yield) * 100, 3) AS min_yield_pct,
       round(max(current_dividend_yield) * 100, 3) AS max_yield_pct,
       round(avg(dividend_cagr_5y) * 100, 2) AS avg_cagr_5y_pct,
       round(avg(dividend_cagr_10y) * 100, 2) AS avg_cagr_10y_pct,
       tickers
FROM rosters
JOIN company_figures ON company_figures.sector IS NOT DISTINCT FROM rosters.sector
GROUP BY rosters.sector, company_count, tickers
