-- uses: monthly_signal_history
WITH months AS (
    SELECT *, lead(month_start) OVER by_month AS next_month,
           lead(close_price) OVER by_month AS next_price,
           (lag(is_signal) OVER by_month
            AND lag(month_start) OVER by_month + INTERVAL 1 MONTH = month_start) IS NOT TRUE
                AS opens
    FROM monthly_signal_history
    WINDOW by_month AS (PARTITION BY ticker ORDER BY month_start)
),
signalling AS (
    SELECT *, max(month_start) FILTER (opens) OVER (PARTITION BY ticker ORDER BY month_start)
                  AS first_month
    FROM months
    WHERE is_signal
)
SELECT ticker, first_month, max(month_start) AS last_month, count(*) AS month_count,
       max(trailing_yield) AS peak_yield, first(close_price ORDER BY month_start) AS entry_price,
       last(next_month ORDER BY month_start) AS exit_month,
       last(next_price ORDER BY month_start) AS exit_price
FROM signalling
GROUP BY ticker, first_month
