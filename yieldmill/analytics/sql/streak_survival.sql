-- uses: raise_streaks
WITH life_table AS (
    SELECT streak_years::INTEGER AS streak_years, count(*) AS reached,
           count(*) FILTER (length = streak_years AND last_raise_year < 2025) AS ended,
           count(*) FILTER (length = streak_years AND last_raise_year = 2025) AS ongoing,
           if(reached = ongoing, 0, ended / (reached - ongoing)) AS hazard
    FROM (SELECT *, unnest(generate_series(1, length)) AS streak_years FROM raise_streaks)
    GROUP BY streak_years
)
SELECT *, product(1 - hazard) OVER (ORDER BY streak_years) AS survival FROM life_table
