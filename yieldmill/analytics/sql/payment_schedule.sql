-- uses: dated_payments
SELECT ticker, count(*) AS payment_days, max(dividend_date) AS last_date,
       median(gap) AS median_gap_days,
       CASE WHEN median_gap_days <= 45 THEN 'monthly' WHEN median_gap_days <= 135 THEN 'quarterly'
            WHEN median_gap_days <= 270 THEN 'half_yearly' WHEN median_gap_days > 270 THEN 'yearly'
       END AS frequency,
       last_date + floor(median_gap_days)::INTEGER AS next_date
FROM (SELECT *, dividend_date - lag(dividend_date) OVER (PARTITION BY ticker ORDER BY dividend_date)
                    AS gap
      FROM (SELECT DISTINCT ticker, dividend_date FROM dated_payments))
GROUP BY ticker
