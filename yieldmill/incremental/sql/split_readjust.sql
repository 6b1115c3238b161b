-- uses: daily_bars, dated_payments
WITH known AS (
    SELECT DISTINCT ON (run, ticker, date::DATE)
           run, ticker, date::DATE AS split_date, if(withdrawn, 1, ratio) AS ratio
    FROM (SELECT *, unnest([DATE '2026-05-09', DATE '2026-06-06']) AS run FROM stock_splits)
    WHERE (withdrawn OR ratio > 0) AND date::DATE <= run AND fetched_at::DATE <= run
    ORDER BY fetched_at DESC, update_id DESC
),
stored AS (
    SELECT ticker, 'close' AS kind, price_date AS value_date, close AS old_value, volume
    FROM daily_bars
    UNION ALL
    SELECT ticker, 'dividend', dividend_date, sum(amount), NULL FROM dated_payments GROUP BY ALL
),
factors AS (
    SELECT *, (SELECT coalesce(product(if(run = '2026-06-06', ratio, 1 / ratio)), 1) FROM known
               WHERE known.ticker = stored.ticker AND split_date > value_date) AS factor
    FROM stored
)
SELECT ticker, kind, value_date, old_value, factor, old_value / factor AS new_value,
       volume * factor AS new_volume
FROM factors
