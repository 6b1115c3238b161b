SELECT ticker, date::DATE AS price_date,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       volume::BIGINT AS volume
FROM raw_prices
WHERE close > 0
