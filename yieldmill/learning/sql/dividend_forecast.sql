-- uses: yearly_totals
WITH centred AS (
    SELECT *, 0.8 ** (2025 - year) AS weight,
           sum(weight * year) OVER company / sum(weight) OVER company AS mean_year,
           sum(weight * ln(total)) OVER company / sum(weight) OVER company AS mean_log
    FROM yearly_totals
    WHERE total > 0
    WINDOW company AS (PARTITION BY ticker)
),
fits AS (
    SELECT ticker, mean_year, mean_log, count(*) AS years_used,
           sum(weight * (year - mean_year) * (ln(total) - mean_log))
               / sum(weight * (year - mean_year) ** 2) AS slope,
           unnest([2026, 2027, 2028, 2029, 2030]) AS forecast_year
    FROM centred
    GROUP BY ticker, mean_year, mean_log
    HAVING count(*) >= 5
)
SELECT ticker, forecast_year, years_used, exp(slope) AS yearly_factor,
       exp(mean_log + slope * (forecast_year - mean_year)) AS forecast_dividend
FROM fits
