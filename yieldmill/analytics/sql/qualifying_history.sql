-- uses: raise_streaks
SELECT streak.ticker, first_raise_year, first_raise_year + 24 AS qualified_year, last_raise_year,
       CASE WHEN last_raise_year = 2025 THEN 'ongoing' WHEN later.total IS NULL THEN 'suspended'
            WHEN later.total = peak.total THEN 'frozen' ELSE 'cut' END AS outcome
FROM raise_streaks AS streak
JOIN yearly_totals AS peak ON peak.ticker = streak.ticker AND peak.year = last_raise_year
LEFT JOIN yearly_totals AS later ON later.ticker = streak.ticker
    AND later.year = last_raise_year + 1
WHERE length >= 25
