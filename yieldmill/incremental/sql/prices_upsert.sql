-- uses: daily_bars, price_decisions
SELECT ticker, price_date, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume::BIGINT AS volume, update_id
FROM (SELECT * FROM daily_bars ANTI JOIN price_decisions USING (ticker, price_date)
      UNION ALL BY NAME
      SELECT * FROM price_decisions WHERE NOT withdrawn)
