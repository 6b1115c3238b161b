-- uses: company_figures
SELECT ticker, company_name, sector, industry, consecutive_years, current_price, price_as_of,
       fifty_two_week_low, fifty_two_week_high, pct_off_52w_high, market_cap,
       round(trailing_pe, 2) AS trailing_pe, round(forward_pe, 2) AS forward_pe,
       round(ev_to_ebitda, 2) AS ev_to_ebitda, round(price_to_book, 2) AS price_to_book,
       current_yield_pct, yield_5y_avg_pct, annual_dividend_rate, payout_ratio_pct, cagr_5y_pct,
       cagr_10y_pct, extracted_at
FROM company_figures
