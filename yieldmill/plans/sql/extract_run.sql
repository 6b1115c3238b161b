-- uses: newest_responses, extract_prices, extract_dividends, extract_fundamentals
WITH listed AS (
    SELECT ticker, coalesce(list(feed) FILTER (good), []) AS good_feeds
    FROM (SELECT DISTINCT ticker FROM companies WHERE ticker IS NOT NULL)
    LEFT JOIN newest_responses USING (ticker)
    GROUP BY ticker
)
SELECT ticker, if(len(good_feeds) = 3, 'loaded', 'failed') AS status,
       [feed FOR feed IN ['prices', 'dividends', 'info'] IF NOT list_contains(good_feeds, feed)][1]
           AS failed_feed,
       (SELECT count(*) FROM extract_prices WHERE ticker = listed.ticker) AS price_rows,
       (SELECT count(*) FROM extract_dividends WHERE ticker = listed.ticker) AS dividend_rows,
       (SELECT count(*) FROM extract_fundamentals WHERE ticker = listed.ticker) AS fundamental_rows
FROM listed
