SELECT DISTINCT ON (ticker, date::DATE) *, date::DATE AS dividend_date
FROM dividend_updates
WHERE date IS NOT NULL AND (withdrawn OR amount > 0)
ORDER BY fetched_at DESC, update_id DESC
