WITH once AS (
    SELECT DISTINCT ticker, date::DATE AS date, amount
    FROM raw_dividends
    WHERE amount > 0 AND date IS NOT NULL
)
SELECT *
FROM once AS own
WHERE (SELECT count(*) < 2 OR own.amount <= 2 * median(amount)
       FROM once
       WHERE ticker = own.ticker AND abs(date - own.date) <= 370
         AND (date <> own.date OR amount <> own.amount))
