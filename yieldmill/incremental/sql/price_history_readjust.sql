-- uses: daily_closes, payment_decisions
WITH factors AS (
    SELECT ticker, product(1 - amount / base) AS lowered_to
    FROM payment_decisions
    JOIN (SELECT ticker, arg_max(close_price, price_date) AS base FROM daily_closes GROUP BY ticker)
        USING (ticker)
    WHERE dividend_date >= DATE '2026-05-09' AND NOT withdrawn AND amount < base
    GROUP BY ticker
)
SELECT ticker, price_date, close_price AS old_close, coalesce(lowered_to, 1) AS factor,
       old_close * factor AS new_close
FROM daily_closes
LEFT JOIN factors USING (ticker)
