-- uses: raise_streaks
SELECT ticker, coalesce(max(length), 0) AS streak_years, max(consecutive_years) AS claimed_years,
       claimed_years::BIGINT - streak_years AS overclaim_years, streak_years >= 25 AS qualifies
FROM companies
LEFT JOIN (SELECT * FROM raise_streaks WHERE last_raise_year = 2025) USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
