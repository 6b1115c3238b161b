-- uses: judged_responses
WITH records AS (
    SELECT * FROM (
        SELECT feed, ticker, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS record
        FROM judged_responses WHERE good AND feed = 'prices'
        UNION ALL
        SELECT feed, ticker, try_cast(body AS JSON) FROM judged_responses
        WHERE good AND feed = 'info')
    WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT feed, ticker, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT feed, field_name,
       CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(DISTINCT ticker) AS ticker_count,
       count(*) / max(all_records) AS record_share
FROM fields
JOIN (SELECT feed, count(*) AS all_records FROM records GROUP BY feed) USING (feed)
GROUP BY ALL
