-- uses: newest_snapshots, daily_closes, dated_payments
SELECT ticker, dividend_yield AS vendor_yield_pct, 100 * paid / last_close AS computed_yield_pct,
       abs(dividend_yield - computed_yield_pct) > computed_yield_pct / 10 AS yield_differs,
       fifty_two_week_high AS vendor_high, computed_high,
       abs(fifty_two_week_high - computed_high) > computed_high / 10 AS high_differs
FROM newest_snapshots AS snapshot,
     LATERAL (SELECT arg_max(close_price, price_date) AS last_close,
                     max(close_price) AS computed_high
              FROM daily_closes
              WHERE ticker = snapshot.ticker AND extracted_at::DATE - price_date BETWEEN 0 AND 364),
     LATERAL (SELECT coalesce(sum(amount), 0) AS paid
              FROM dated_payments
              WHERE ticker = snapshot.ticker
                  AND extracted_at::DATE - dividend_date BETWEEN 0 AND 364)
