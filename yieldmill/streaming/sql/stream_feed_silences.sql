WITH spells AS (
    SELECT ticker, fetched_at AS silent_from,
           lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) AS resumed_at,
           max(fetched_at) OVER () AS clock
    FROM (SELECT DISTINCT ticker, fetched_at FROM price_updates)
)
SELECT ticker, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, clock)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM spells
WHERE silent_seconds > 7 * 86400
