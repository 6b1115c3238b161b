-- uses: company_figures
SELECT ticker, company_name, sector, consecutive_years, current_price, fifty_two_week_low,
       fifty_two_week_high, pct_off_52w_high, current_yield_pct, yield_5y_avg_pct,
       if(average_yield = 0, NULL, round(100 * (current_dividend_yield / average_yield - 1), 2))
           AS yield_premium_pct,
       payout_ratio_pct, cagr_5y_pct, round(annual_dividend_current, 4) AS annual_dividend
FROM company_figures
WHERE current_dividend_yield > average_yield
