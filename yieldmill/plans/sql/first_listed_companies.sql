-- uses: seed_load
SELECT * FROM seed_load WHERE ticker IS NOT NULL ORDER BY line_no LIMIT 3
