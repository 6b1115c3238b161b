SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(hours_back) AS window_start,
       count(*) AS delivered_rows, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (withdrawn) AS withdrawals,
       count(DISTINCT update_id) FILTER (NOT withdrawn AND (close IS NULL OR close <= 0))
           AS bad_closes,
       count(DISTINCT update_id) FILTER (
           NOT withdrawn AND close > 0 AND (date IS NULL OR open + high + low + volume IS NULL)
       ) AS null_failures,
       if(null_failures > 0, 'error', 'pass') AS status
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM price_updates)
GROUP BY window_start
