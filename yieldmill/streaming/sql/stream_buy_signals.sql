-- uses: newest_snapshots, int_yield_history
WITH triggers AS (
    SELECT DISTINCT ticker, date::DATE AS price_date, update_id, close AS close_price,
           dividend_rate / close AS live_yield, average_yield, fetched_at
    FROM price_updates
    JOIN newest_snapshots USING (ticker)
    JOIN (SELECT ticker, arg_max(yield_5y_rolling_avg, dividend_year) AS average_yield
          FROM int_yield_history GROUP BY ticker) USING (ticker)
    WHERE NOT withdrawn AND date >= DATE '2026-05-09' AND close > 0 AND live_yield > average_yield
      AND ticker IN (SELECT ticker FROM companies)
)
SELECT DISTINCT ON (ticker, price_date)
       * EXCLUDE (fetched_at), count(*) OVER (PARTITION BY ticker, price_date) AS trigger_count
FROM triggers
ORDER BY fetched_at, update_id
