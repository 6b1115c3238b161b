-- uses: listed_sectors, monthly_returns
WITH compared AS (
    SELECT *, avg(monthly_return) OVER (
               PARTITION BY sector, month_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
                   AS others
    FROM listed_sectors JOIN monthly_returns USING (ticker)
)
SELECT sector, ticker, count(*) AS month_count, regr_slope(monthly_return, others) AS beta,
       regr_r2(monthly_return, others) AS r_squared
FROM compared
WHERE others IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 24 AND count(DISTINCT monthly_return) > 1 AND count(DISTINCT others) > 1
