-- uses: trailing_yield_daily
WITH months AS (
    SELECT ticker, date_trunc('month', price_date)::DATE AS month_start,
           arg_max(close_price, price_date) AS close_price,
           arg_max(trailing_yield, price_date) AS trailing_yield
    FROM trailing_yield_daily
    GROUP BY ALL
)
SELECT own.ticker, own.month_start, own.close_price, own.trailing_yield,
       count(earlier.ticker) AS baseline_months,
       if(baseline_months >= 12, avg(earlier.trailing_yield), NULL) AS baseline_yield,
       own.trailing_yield - baseline_yield > 1e-12 AS is_signal
FROM months AS own
LEFT JOIN months AS earlier ON earlier.ticker = own.ticker AND earlier.month_start < own.month_start
                           AND earlier.month_start >= own.month_start - INTERVAL 60 MONTH
GROUP BY own.ticker, own.month_start, own.close_price, own.trailing_yield
