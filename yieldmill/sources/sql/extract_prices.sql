-- uses: loaded_responses
WITH bars AS (
    SELECT ticker, unnest(json_extract(lower(body), '$[*]')) AS bar
    FROM loaded_responses
    WHERE feed = 'prices'
),
typed AS (
    SELECT ticker,
           date_trunc('day', CASE
               WHEN regexp_matches(bar ->> 'date', 't.*[z+-]')
               THEN make_timestamp(epoch_us(try_cast(upper(bar ->> 'date') AS TIMESTAMPTZ)))
               ELSE try_cast(upper(bar ->> 'date') AS TIMESTAMP) END)::TIMESTAMP AS date,
           try_cast((bar -> 'open')::VARCHAR || '' AS DOUBLE) AS open,
           try_cast((bar -> 'high')::VARCHAR || '' AS DOUBLE) AS high,
           try_cast((bar -> 'low')::VARCHAR || '' AS DOUBLE) AS low,
           try_cast((bar -> 'close')::VARCHAR || '' AS DOUBLE) AS close,
           try_cast((bar -> 'volume')::VARCHAR || '' AS DOUBLE) AS volume
    FROM bars
)
SELECT * FROM typed WHERE date >= TIMESTAMP '2016-06-06'
