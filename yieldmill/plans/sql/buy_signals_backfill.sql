-- uses: daily_closes, dated_payments
WITH runs AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2026-04-01', INTERVAL 3 MONTH))::DATE
               AS run_date
),
closes AS (
    SELECT run_date, ticker, year(price_date) AS year, arg_max(close_price, price_date) AS price
    FROM runs JOIN daily_closes ON price_date < run_date
    GROUP BY ALL
),
paid AS (
    SELECT run_date, ticker, year(dividend_date) AS year, sum(amount) AS total
    FROM runs JOIN dated_payments ON dividend_date < run_date
    GROUP BY ALL
),
averages AS (
    SELECT run_date, ticker, list(round(total / price, 6) ORDER BY year)[-5:] AS recent,
           round(list_sum(recent) / len(recent), 6) AS average
    FROM paid NATURAL JOIN closes
    GROUP BY run_date, ticker
),
growth AS (
    SELECT run_date, ticker,
           round((max(total) FILTER (year = year(run_date) - 1)
                  / max(total) FILTER (year = year(run_date) - 6)) ** 0.2 - 1, 6) AS rate
    FROM paid
    GROUP BY run_date, ticker
),
quoted AS (
    SELECT DISTINCT ON (run_date, ticker) run_date, ticker, dividend_yield / 100 AS current_yield
    FROM runs JOIN fundamentals_history ON extracted_at < run_date
    ORDER BY extracted_at DESC
)
SELECT run_date, ticker, current_price, round(100 * current_yield, 3) AS current_yield_pct,
       round(100 * average, 3) AS yield_5y_avg_pct,
       if(average = 0, NULL, round(100 * (current_yield / average - 1), 2)) AS yield_premium_pct,
       round(100 * rate, 2) AS cagr_5y_pct
FROM quoted
NATURAL JOIN averages
NATURAL JOIN growth
NATURAL JOIN (SELECT run_date, ticker, arg_max(price, year) AS current_price
              FROM closes GROUP BY ALL)
WHERE current_yield > average AND ticker IN (SELECT ticker FROM companies)
