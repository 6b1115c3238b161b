-- uses: newest_responses
SELECT ticker, feed, fetched_at, try_cast(body AS JSON) AS body
FROM newest_responses
WHERE ticker IN (SELECT ticker FROM companies)
  AND ticker IN (SELECT ticker FROM newest_responses WHERE good GROUP BY ticker HAVING count(*) = 3)
