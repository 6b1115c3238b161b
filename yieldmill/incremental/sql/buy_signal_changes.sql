-- uses: mart_buy_signals, extract_fundamentals
WITH refreshed AS (
    SELECT * FROM raw_fundamentals ANTI JOIN extract_fundamentals USING (ticker)
    UNION ALL SELECT * FROM extract_fundamentals
),
now AS (
    SELECT ticker,
           max(round(100 * (dividend_yield / 100 / nullif(average, 0) - 1), 2)) AS new_premium_pct
    FROM refreshed
    JOIN (SELECT ticker, arg_max(yield_5y_rolling_avg, dividend_year) AS average
          FROM int_yield_history GROUP BY ticker) USING (ticker)
    WHERE dividend_yield / 100 > average AND ticker IN (SELECT ticker FROM companies)
    GROUP BY ticker
),
was AS (SELECT ticker, max(yield_premium_pct) AS old_premium_pct
        FROM mart_buy_signals GROUP BY ticker)
SELECT ticker,
       CASE WHEN was.ticker IS NULL THEN 'entered' WHEN now.ticker IS NULL THEN 'left'
            ELSE 'stayed' END AS change_kind,
       old_premium_pct, new_premium_pct
FROM was FULL JOIN now USING (ticker)
