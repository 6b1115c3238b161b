-- uses: monthly_signal_history
WITH fits AS (
    SELECT ticker, count(*) AS pair_count,
           regr_slope(ln(later.trailing_yield), ln(earlier.trailing_yield)) AS persistence,
           regr_intercept(ln(later.trailing_yield), ln(earlier.trailing_yield)) AS intercept
    FROM monthly_signal_history AS earlier JOIN monthly_signal_history AS later USING (ticker)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
      AND earlier.trailing_yield > 0 AND later.trailing_yield > 0
    GROUP BY ticker
    HAVING count(*) >= 24 AND count(DISTINCT earlier.trailing_yield) > 1
)
SELECT ticker, pair_count, persistence, ln(0.5) / ln(reverting) AS half_life_months,
       exp(intercept / (1 - reverting)) AS long_run_yield
FROM (SELECT *, if(persistence > 0 AND persistence < 1, persistence, NULL) AS reverting FROM fits)
