-- uses: stg_fundamentals, market_summary
SELECT *,
       round(current_price / nullif(fifty_two_week_high, 0) - 1, 4) AS pct_off_52w_high,
       round(current_dividend_yield * 100, 3) AS current_yield_pct,
       round(average_yield * 100, 3) AS yield_5y_avg_pct,
       round(payout_ratio * 100, 2) AS payout_ratio_pct,
       round(dividend_cagr_5y * 100, 2) AS cagr_5y_pct,
       round(dividend_cagr_10y * 100, 2) AS cagr_10y_pct
FROM stg_fundamentals
LEFT JOIN market_summary USING (ticker)
