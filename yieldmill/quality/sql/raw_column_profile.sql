WITH columns AS (
    UNPIVOT (SELECT 'raw_prices' AS source_name,
                    coalesce(list(COLUMNS(* EXCLUDE (ticker, date))), [])
             FROM raw_prices
             UNION ALL BY NAME
             SELECT 'raw_dividends' AS source_name, coalesce(list(amount), []) AS amount
             FROM raw_dividends
             UNION ALL BY NAME
             SELECT 'raw_fundamentals' AS source_name,
                    coalesce(list(COLUMNS(* EXCLUDE (
                        ticker, long_name, sector, industry, consecutive_years, currency,
                        extracted_at))), [])
             FROM raw_fundamentals)
    ON COLUMNS(* EXCLUDE (source_name)) INTO NAME column_name VALUE cells
)
SELECT source_name, column_name, len(cells) AS row_count,
       len([cell FOR cell IN cells IF cell IS NULL]) AS null_count,
       len([cell FOR cell IN cells IF cell = 0]) AS zero_count,
       len([cell FOR cell IN cells IF cell < 0]) AS negative_count,
       len(list_distinct([if(cell = 0, 0, cell) FOR cell IN cells])) AS distinct_count,
       list_min(cells) AS min_value, list_max(cells) AS max_value, list_avg(cells) AS mean_value
FROM columns
