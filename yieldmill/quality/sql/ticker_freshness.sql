-- uses: daily_closes
SELECT ticker, max(price_date) AS price_as_of, arg_max(close_price, price_date) AS current_price,
       (DATE '2026-05-09' - price_as_of)::INTEGER AS age_days,
       CASE WHEN age_days IS NULL OR age_days > 30 THEN 'error'
            WHEN age_days > 7 THEN 'warn' ELSE 'pass' END AS status
FROM companies
LEFT JOIN (SELECT * FROM daily_closes WHERE price_date <= DATE '2026-05-09') USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
