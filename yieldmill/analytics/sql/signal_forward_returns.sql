-- uses: monthly_signal_history
WITH outcomes AS (
    SELECT year(own.month_start)::INTEGER AS signal_year,
           date_diff('month', own.month_start, later.month_start)::INTEGER AS horizon_months,
           own.is_signal, later.close_price / own.close_price AS ratio
    FROM monthly_signal_history AS own JOIN monthly_signal_history AS later USING (ticker)
)
SELECT signal_year, horizon_months, is_signal, count(*) AS observations,
       avg(ratio - 1) AS mean_return, median(ratio - 1) AS median_return,
       count(*) FILTER (ratio > 1) / count(*) AS gain_share
FROM outcomes
WHERE is_signal IS NOT NULL AND horizon_months IN (3, 12, 36) AND ratio BETWEEN 0.1 AND 10
GROUP BY ALL
