SELECT ticker, extracted_at, lag(extracted_at) OVER in_time AS previous_at,
       lag(dividend_rate) OVER in_time AS old_rate, dividend_rate AS new_rate,
       if(new_rate > old_rate, 'raise', 'cut') AS change_kind
FROM (SELECT DISTINCT * FROM fundamentals_history WHERE dividend_rate IS NOT NULL)
WINDOW in_time AS (PARTITION BY ticker ORDER BY extracted_at)
QUALIFY new_rate <> old_rate
