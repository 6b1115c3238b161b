-- uses: listed_sectors, newest_snapshots
WITH RECURSIVE passes AS (
    SELECT listed_sectors.sector, count(*) AS started_with, 0 AS rounds, list(trailing_pe) AS kept
    FROM listed_sectors JOIN newest_snapshots USING (ticker)
    WHERE trailing_pe IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT sector, started_with, rounds + 1, remaining
    FROM (SELECT *, [pe FOR pe IN kept IF abs(pe - centre) <= reach + 1e-10] AS remaining
          FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) AS reach FROM passes))
    WHERE len(remaining) < len(kept)
)
SELECT DISTINCT ON (sector) sector, len(kept) AS kept_count,
       started_with - len(kept) AS removed_count,
       rounds, list_avg(kept) AS mean_pe, list_min(kept) AS low_pe, list_max(kept) AS high_pe
FROM passes
ORDER BY rounds DESC
