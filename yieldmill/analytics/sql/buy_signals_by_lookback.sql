-- uses: int_yield_history, newest_snapshots
WITH lookbacks AS (
    SELECT ticker, list(dividend_yield ORDER BY dividend_year DESC) AS yields,
           unnest([3, 5, 10]) AS lookback_years
    FROM int_yield_history
    GROUP BY ticker
)
SELECT ticker, lookback_years, len(yields[:lookback_years])::INTEGER AS years_used,
       dividend_yield / 100 AS current_yield, list_avg(yields[:lookback_years]) AS average_yield,
       current_yield / nullif(average_yield, 0) AS yield_ratio,
       current_yield - average_yield > 1e-12 AS is_signal
FROM lookbacks JOIN newest_snapshots USING (ticker)
WHERE dividend_yield IS NOT NULL
  AND ticker IN (SELECT ticker FROM companies WHERE consecutive_years >= 25)
