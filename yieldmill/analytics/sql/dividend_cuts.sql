-- uses: yearly_totals
SELECT earlier.ticker, earlier.year + 1 AS cut_year, earlier.total AS prior_total,
       coalesce(later.total, 0) AS cut_total, if(cut_total = 0, 'suspended', 'cut') AS cut_kind,
       cut_total / prior_total AS kept_ratio,
       (SELECT min(year) FROM yearly_totals
        WHERE ticker = earlier.ticker AND year > earlier.year AND total >= earlier.total)
           AS recovery_year
FROM yearly_totals AS earlier
LEFT JOIN yearly_totals AS later ON later.ticker = earlier.ticker AND later.year = earlier.year + 1
WHERE cut_year <= 2025 AND cut_total < prior_total
