-- uses: loaded_responses
WITH pairs AS (
    SELECT ticker, unnest(json_extract(body, '$[*]')) AS pair
    FROM loaded_responses
    WHERE feed = 'dividends'
)
SELECT ticker,
       date_trunc('day', CASE
           WHEN regexp_matches(pair ->> 0, 'T.*[Z+-]')
           THEN make_timestamp(epoch_us(try_cast(pair ->> 0 AS TIMESTAMPTZ)))
           ELSE try_cast(pair ->> 0 AS TIMESTAMP) END)::TIMESTAMP AS date,
       CASE WHEN json_type(pair -> 1) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(pair -> 1 AS DOUBLE) END AS amount
FROM pairs
WHERE json_type(pair) = 'ARRAY'
