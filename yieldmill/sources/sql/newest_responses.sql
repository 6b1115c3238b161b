-- uses: judged_responses
SELECT DISTINCT ON (ticker, feed) *
FROM judged_responses
ORDER BY fetched_at DESC, response_id DESC
