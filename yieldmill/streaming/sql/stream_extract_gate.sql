-- uses: judged_responses
SELECT ticker, sum(calls)::BIGINT AS responses, sum(bad)::BIGINT AS bad_responses,
       count(loaded_at)::INTEGER AS good_feeds, if(good_feeds = 3, max(loaded_at), NULL) AS ready_at
FROM (SELECT ticker, feed, count(*) AS calls, count(*) FILTER (NOT good) AS bad,
             min(fetched_at) FILTER (good) AS loaded_at
      FROM judged_responses GROUP BY ALL)
WHERE ticker IN (SELECT ticker FROM companies)
GROUP BY ticker
