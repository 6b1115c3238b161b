-- uses: price_decisions
SELECT ticker, date_trunc('week', price_date)::DATE AS week_start, count(*) AS trading_days,
       arg_min(close, price_date) AS first_close, arg_max(close, price_date) AS last_close,
       max(close) AS high_close, min(close) AS low_close, sum(volume) AS volume
FROM price_decisions
WHERE NOT withdrawn
GROUP BY ALL
