-- uses: company_figures
WITH signals AS (
    SELECT ticker, max(current_dividend_yield) AS current_yield,
           max(current_yield_pct) AS current_yield_pct, max(yield_5y_avg_pct) AS yield_5y_avg_pct
    FROM company_figures
    WHERE current_dividend_yield > average_yield
    GROUP BY ticker
),
complete_years AS (
    SELECT ticker, arg_max(yield_5y_rolling_avg, dividend_year) AS complete_mean
    FROM int_yield_history
    WHERE dividend_year <= 2025
    GROUP BY ticker
)
SELECT ticker, current_yield_pct, yield_5y_avg_pct,
       round(complete_mean * 100, 3) AS complete_years_avg_pct,
       current_yield > complete_mean AS still_signals
FROM signals LEFT JOIN complete_years USING (ticker)
