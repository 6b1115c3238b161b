SELECT ticker, ifnull(long_name, company_name) AS company_name, companies.sector, industry,
       companies.consecutive_years, market_cap, enterprise_value, trailing_pe, forward_pe,
       price_to_book, ebitda, enterprise_to_ebitda AS ev_to_ebitda,
       dividend_yield / 100 AS current_dividend_yield, dividend_rate AS annual_dividend_rate,
       payout_ratio, trailing_eps, book_value, fifty_two_week_high, fifty_two_week_low, currency,
       extracted_at
FROM raw_fundamentals
JOIN companies USING (ticker)
