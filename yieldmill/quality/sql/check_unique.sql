-- uses: mart_company_overview, mart_dividend_growth, mart_valuation, mart_sectors, mart_buy_signals
SELECT relation, if(relation = 'mart_sectors', 'sector', 'ticker') AS column_name, key_value,
       count(*) AS row_count
FROM (
    SELECT 'stg_fundamentals' AS relation, ticker AS key_value FROM stg_fundamentals
    UNION ALL SELECT 'int_dividend_cagr', ticker FROM int_dividend_cagr
    UNION ALL SELECT 'mart_company_overview', ticker FROM mart_company_overview
    UNION ALL SELECT 'mart_dividend_growth', ticker FROM mart_dividend_growth
    UNION ALL SELECT 'mart_valuation', ticker FROM mart_valuation
    UNION ALL SELECT 'mart_sectors', sector FROM mart_sectors
    UNION ALL SELECT 'mart_buy_signals', ticker FROM mart_buy_signals
)
WHERE key_value IS NOT NULL
GROUP BY relation, key_value
HAVING count(*) > 1
