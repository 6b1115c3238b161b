SELECT DISTINCT update_id, ticker, date::DATE AS price_date,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       volume::BIGINT AS volume, fetched_at
FROM price_updates
WHERE NOT withdrawn AND date IS NOT NULL AND close > 0
