-- uses: check_unique, check_value_ranges, check_accepted_sectors
WITH null_counts AS (
    SELECT 'stg_prices' AS relation, count(*) - count(COLUMNS(*)) FROM stg_prices
    UNION ALL BY NAME
    SELECT 'stg_dividends' AS relation, count(*) - count(COLUMNS(*)) FROM stg_dividends
    UNION ALL BY NAME
    SELECT 'stg_fundamentals' AS relation,
           count(*) - count(ticker) AS ticker,
           count(*) - count(company_name) AS company_name,
           count(*) - count(sector) AS sector,
           count(*) - count(consecutive_years) AS consecutive_years,
           count(*) - count(currency) AS currency
    FROM stg_fundamentals
    UNION ALL BY NAME
    SELECT 'int_annual_dividends' AS relation,
           count(*) - count(ticker) AS ticker,
           count(*) - count(dividend_year) AS dividend_year,
           count(*) - count(annual_dividend) AS annual_dividend,
           count(*) - count(payment_count) AS payment_count
    FROM int_annual_dividends
    UNION ALL BY NAME
    SELECT 'int_dividend_cagr' AS relation, count(*) - count(ticker) AS ticker
    FROM int_dividend_cagr
    UNION ALL BY NAME
    SELECT 'int_yield_history' AS relation,
           count(*) - count(ticker) AS ticker,
           count(*) - count(dividend_year) AS dividend_year,
           count(*) - count(annual_dividend) AS annual_dividend,
           count(*) - count(dividend_yield) AS dividend_yield
    FROM int_yield_history
    UNION ALL BY NAME
    SELECT 'mart_company_overview' AS relation,
           count(*) - count(ticker) AS ticker,
           count(*) - count(company_name) AS company_name,
           count(*) - count(sector) AS sector,
           count(*) - count(consecutive_years) AS consecutive_years
    FROM mart_company_overview
    UNION ALL BY NAME
    SELECT 'mart_dividend_growth' AS relation,
           count(*) - count(ticker) AS ticker,
           count(*) - count(company_name) AS company_name
    FROM mart_dividend_growth
    UNION ALL BY NAME
    SELECT 'mart_valuation' AS relation, count(*) - count(ticker) AS ticker FROM mart_valuation
    UNION ALL BY NAME
    SELECT 'mart_sectors' AS relation,
           count(*) - count(sector) AS sector,
           count(*) - count(company_count) AS company_count
    FROM mart_sectors
    UNION ALL BY NAME
    SELECT 'mart_buy_signals' AS relation, count(*) - count(ticker) AS ticker FROM mart_buy_signals
),
other_checks (relation, column_name, check_name) AS (
    VALUES ('stg_fundamentals', 'ticker', 'unique'), ('int_dividend_cagr', 'ticker', 'unique'),
           ('mart_company_overview', 'ticker', 'unique'),
           ('mart_dividend_growth', 'ticker', 'unique'),
           ('mart_valuation', 'ticker', 'unique'), ('mart_sectors', 'sector', 'unique'),
           ('mart_buy_signals', 'ticker', 'unique'),
           ('stg_dividends', 'dividend_amount', 'not_negative'),
           ('stg_fundamentals', 'current_dividend_yield', 'not_negative'),
           ('int_yield_history', 'dividend_yield', 'not_negative'),
           ('stg_fundamentals', 'sector', 'accepted_values'),
           ('stg_fundamentals', 'payout_ratio', 'between_values')
),
offences AS (
    SELECT relation, column_name, 'unique' AS check_name FROM check_unique
    UNION ALL SELECT relation, column_name, check_name FROM check_value_ranges
    UNION ALL SELECT 'stg_fundamentals', 'sector', 'accepted_values' FROM check_accepted_sectors
),
counted AS (
    SELECT relation, column_name, 'not_null' AS check_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (relation))))
    UNION ALL
    SELECT relation, column_name, check_name, count(offences.relation)
    FROM other_checks NATURAL LEFT JOIN offences
    GROUP BY ALL
)
SELECT relation, column_name, check_name,
       if(check_name = 'between_values', 'warn', 'error') AS severity, failures,
       if(failures = 0, 'pass', severity) AS status
FROM counted
