-- uses: stg_dividends, mart_company_overview, mart_dividend_growth, mart_valuation, mart_sectors
-- uses: mart_buy_signals
SELECT relation, layer, if(layer IN ('seed', 'marts'), 'table', 'view') AS stored_as, row_count,
       column_count
FROM (
    SELECT 'companies' AS relation, 'seed' AS layer, count(*) AS row_count, 4 AS column_count
    FROM companies
    UNION ALL SELECT 'stg_prices', 'staging', count(*), 7 FROM stg_prices
    UNION ALL SELECT 'stg_dividends', 'staging', count(*), 3 FROM stg_dividends
    UNION ALL SELECT 'stg_fundamentals', 'staging', count(*), 21 FROM stg_fundamentals
    UNION ALL SELECT 'int_annual_dividends', 'intermediate', count(*), 6 FROM int_annual_dividends
    UNION ALL SELECT 'int_dividend_cagr', 'intermediate', count(*), 6 FROM int_dividend_cagr
    UNION ALL SELECT 'int_yield_history', 'intermediate', count(*), 6 FROM int_yield_history
    UNION ALL SELECT 'mart_company_overview', 'marts', count(*), 22 FROM mart_company_overview
    UNION ALL SELECT 'mart_dividend_growth', 'marts', count(*), 14 FROM mart_dividend_growth
    UNION ALL SELECT 'mart_valuation', 'marts', count(*), 18 FROM mart_valuation
    UNION ALL SELECT 'mart_sectors', 'marts', count(*), 14 FROM mart_sectors
    UNION ALL SELECT 'mart_buy_signals', 'marts', count(*), 14 FROM mart_buy_signals
)
