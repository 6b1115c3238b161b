-- uses: stg_prices, stg_dividends, stg_fundamentals
WITH required AS (
    SELECT 'stg_prices' AS relation, ticker, price_date AS row_date, to_json(stg_prices) AS fields
    FROM stg_prices
    UNION ALL
    SELECT 'stg_dividends', ticker, dividend_date, to_json(stg_dividends) FROM stg_dividends
    UNION ALL
    SELECT 'stg_fundamentals', ticker, extracted_at::DATE,
           to_json(struct_pack(ticker, company_name, sector, consecutive_years, currency))
    FROM stg_fundamentals
)
SELECT relation, column_name, ticker, row_date
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM required)
WHERE json_type(fields, column_name) = 'NULL'
