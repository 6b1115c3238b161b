WITH snapshots AS (
    SELECT * FROM raw_fundamentals
    UNION
    SELECT * FROM fundamentals_history ANTI JOIN raw_fundamentals USING (ticker, extracted_at)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY extracted_at)
            - row_number() OVER (PARTITION BY ticker, long_name, industry, currency, dividend_rate
                                 ORDER BY extracted_at) AS island
    FROM snapshots
)
SELECT ticker, (row_number() OVER in_time)::INTEGER AS version_no, long_name, industry, currency,
       dividend_rate, min(extracted_at) AS valid_from,
       lead(min(extracted_at)) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
       count(*) AS snapshot_count
FROM islands
GROUP BY ticker, long_name, industry, currency, dividend_rate, island
WINDOW in_time AS (PARTITION BY ticker ORDER BY min(extracted_at))
