-- uses: seed_load as companies, extract_prices as raw_prices, extract_dividends as raw_dividends
-- uses: extract_fundamentals as raw_fundamentals, mart_buy_signals
SELECT * FROM mart_buy_signals
