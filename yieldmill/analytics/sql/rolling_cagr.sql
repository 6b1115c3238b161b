-- uses: yearly_totals
SELECT ticker, later.year AS ref_year, later.year - earlier.year AS horizon_years,
       earlier.total AS start_total, later.total AS end_total,
       (end_total / start_total) ** (1 / horizon_years) - 1 AS cagr,
       rank() OVER (PARTITION BY ref_year, horizon_years ORDER BY end_total / start_total DESC)
           AS growth_rank
FROM yearly_totals AS later JOIN yearly_totals AS earlier USING (ticker)
WHERE horizon_years IN (1, 3, 5, 10) AND start_total > 0 AND end_total > 0
