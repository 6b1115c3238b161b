-- uses: daily_bars
SELECT ticker, grain, date_trunc(grain, price_date)::DATE AS period_start,
       max(price_date) AS last_date, count(*) AS trading_days,
       first(open ORDER BY price_date) AS open_price, max(high) AS high_price,
       min(low) AS low_price,
       last(close ORDER BY price_date) AS close_price, sum(volume) AS volume
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM daily_bars)
GROUP BY ALL
