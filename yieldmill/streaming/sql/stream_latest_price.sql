-- uses: price_decisions
SELECT DISTINCT ON (ticker) ticker, price_date AS price_as_of, close AS current_price, update_id
FROM price_decisions
WHERE NOT withdrawn
ORDER BY price_date DESC
