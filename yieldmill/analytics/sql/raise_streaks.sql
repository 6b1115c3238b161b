-- uses: yearly_totals
WITH raises AS (
    SELECT ticker, later.year
    FROM yearly_totals AS later JOIN yearly_totals AS earlier USING (ticker)
    WHERE later.year = earlier.year + 1 AND later.total > earlier.total
),
starts AS (SELECT * FROM raises EXCEPT SELECT ticker, year + 1 FROM raises),
ends AS (SELECT * FROM raises EXCEPT SELECT ticker, year - 1 FROM raises)
SELECT ticker, starts.year AS first_raise_year, min(ends.year) AS last_raise_year,
       last_raise_year - first_raise_year + 1 AS length
FROM starts JOIN ends USING (ticker)
WHERE ends.year >= starts.year
GROUP BY ticker, starts.year
