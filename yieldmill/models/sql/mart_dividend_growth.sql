-- uses: company_figures, int_annual_dividends
WITH newest_first AS (
    SELECT ticker,
           first(annual_dividend ORDER BY dividend_year DESC NULLS LAST) AS latest_total,
           max(dividend_year) AS ref_year,
           (list(yoy_growth_pct ORDER BY dividend_year DESC NULLS LAST)
               FILTER (yoy_growth_pct IS NOT NULL))[:5] AS changes
    FROM int_annual_dividends
    GROUP BY ticker
)
SELECT ticker, company_name, sector, consecutive_years,
       round(latest_total, 4) AS annual_dividend_current, ref_year,
       round(annual_dividend_5y_ago, 4) AS annual_dividend_5y_ago,
       round(annual_dividend_10y_ago, 4) AS annual_dividend_10y_ago,
       cagr_5y_pct, cagr_10y_pct, round(list_sum(changes) / len(changes), 2) AS avg_yoy_5y_pct,
       list_min(changes) AS min_yoy_5y_pct, list_max(changes) AS max_yoy_5y_pct,
       len([change FOR change IN changes IF change > 0]) AS years_positive_growth
FROM company_figures
LEFT JOIN newest_first USING (ticker)
