WITH sources AS (
    SELECT 'raw_prices' AS source_name, max(date) AS max_loaded_at FROM raw_prices
    UNION ALL SELECT 'raw_fundamentals', max(extracted_at) FROM raw_fundamentals
)
SELECT source_name, checked_at, max_loaded_at,
       (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 30 * 86400 THEN 'error'
            WHEN age_seconds > 7 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, unnest(['2026-05-10', '2026-05-16', '2026-06-08'])::TIMESTAMP AS checked_at
      FROM sources)
