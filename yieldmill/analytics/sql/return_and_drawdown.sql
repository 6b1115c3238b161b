-- uses: price_spikes
WITH days AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak,
           close_price / peak - 1 AS drawdown
    FROM daily_closes ANTI JOIN price_spikes USING (ticker, price_date)
),
worst AS (
    SELECT DISTINCT ON (ticker) ticker, drawdown AS max_drawdown, peak AS worst_peak,
           if(drawdown < 0, price_date, NULL) AS trough_date
    FROM days
    ORDER BY drawdown, price_date
)
SELECT ticker,
       (arg_max(close_price, price_date) / arg_min(close_price, price_date))
           ** (365.25 / (max(price_date) - min(price_date))) - 1 AS annual_return,
       max_drawdown,
       min(price_date) FILTER (close_price = worst_peak AND price_date <= trough_date) AS peak_date,
       trough_date,
       min(price_date) FILTER (close_price >= worst_peak AND price_date > trough_date)
           AS recovery_date
FROM days JOIN worst USING (ticker)
GROUP BY ticker, max_drawdown, trough_date
HAVING count(*) >= 2
