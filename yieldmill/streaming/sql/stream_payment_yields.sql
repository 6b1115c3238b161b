WITH matched AS (
    SELECT DISTINCT update_id, ticker, date::DATE AS dividend_date, amount AS dividend_amount,
           (SELECT first(price.close ORDER BY price.fetched_at DESC, price.update_id DESC)
            FROM price_updates AS price
            WHERE NOT price.withdrawn AND price.close > 0 AND price.ticker = payment.ticker
              AND price.date::DATE = payment.date::DATE
              AND abs(epoch_us(price.fetched_at) - epoch_us(payment.fetched_at)) <= 86400e6
           ) AS close_price
    FROM dividend_updates AS payment
    WHERE NOT withdrawn AND date IS NOT NULL AND amount > 0
)
SELECT *, dividend_amount / close_price AS payment_yield FROM matched
