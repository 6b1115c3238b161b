SELECT DISTINCT ON (ticker, date::DATE) *, date::DATE AS price_date
FROM price_updates
WHERE date IS NOT NULL AND (withdrawn OR close > 0)
ORDER BY fetched_at DESC, update_id DESC
