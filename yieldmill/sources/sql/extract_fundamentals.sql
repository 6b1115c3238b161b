-- uses: loaded_responses
WITH profiles AS (
    SELECT *,
           [CASE WHEN json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(figure AS DOUBLE) END
            FOR figure IN json_extract(body, [
                'marketCap', 'trailingPE', 'forwardPE', 'priceToBook', 'enterpriseValue', 'ebitda',
                'enterpriseToEbitda', 'payoutRatio', 'dividendYield', 'dividendRate',
                'trailingEps', 'bookValue', 'fiftyTwoWeekHigh', 'fiftyTwoWeekLow'])] AS figures
    FROM loaded_responses
    WHERE feed = 'info'
)
SELECT ticker, body ->> 'longName' AS long_name, body ->> 'sector' AS sector,
       body ->> 'industry' AS industry,
       (SELECT max(consecutive_years) FROM companies WHERE ticker = profiles.ticker)
           AS consecutive_years,
       figures[1] AS market_cap, figures[2] AS trailing_pe, figures[3] AS forward_pe,
       figures[4] AS price_to_book, figures[5] AS enterprise_value, figures[6] AS ebitda,
       figures[7] AS enterprise_to_ebitda, figures[8] AS payout_ratio,
       figures[9] AS dividend_yield, figures[10] AS dividend_rate, figures[11] AS trailing_eps,
       figures[12] AS book_value, figures[13] AS fifty_two_week_high,
       figures[14] AS fifty_two_week_low,
       if(list_contains(json_keys(body), 'currency'), body ->> 'currency', 'USD') AS currency,
       fetched_at AS extracted_at
FROM profiles
