-- uses: listed_sectors, monthly_returns
SELECT *, 100 * exp(sum(ln(1 + mean_return)) OVER (PARTITION BY sector ORDER BY month_start))
              AS index_level
FROM (SELECT sector, month_start, count(*) AS member_count, avg(monthly_return) AS mean_return
      FROM listed_sectors JOIN monthly_returns USING (ticker)
      GROUP BY ALL)
