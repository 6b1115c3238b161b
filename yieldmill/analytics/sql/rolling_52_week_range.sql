-- uses: daily_closes
SELECT *, count(*) OVER weeks AS window_days, max(close_price) OVER weeks AS high_52w,
       min(close_price) OVER weeks AS low_52w, close_price / high_52w - 1 AS off_high,
       (max({'price': close_price, 'day': price_date}) OVER weeks).day AS high_date
FROM daily_closes
WINDOW weeks AS (PARTITION BY ticker ORDER BY price_date RANGE INTERVAL 363 DAY PRECEDING)
