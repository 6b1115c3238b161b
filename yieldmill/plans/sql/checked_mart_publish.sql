-- uses: mart_company_overview, mart_dividend_growth, mart_valuation, mart_sectors, mart_buy_signals
WITH built AS (
    SELECT 'mart_company_overview' AS relation, ticker AS key,
           company_name || sector || consecutive_years IS NOT NULL AS filled
    FROM mart_company_overview
    UNION ALL SELECT 'mart_dividend_growth', ticker, company_name IS NOT NULL
              FROM mart_dividend_growth
    UNION ALL SELECT 'mart_valuation', ticker, true FROM mart_valuation
    UNION ALL SELECT 'mart_sectors', sector, company_count IS NOT NULL FROM mart_sectors
    UNION ALL SELECT 'mart_buy_signals', ticker, true FROM mart_buy_signals
),
judged AS (
    SELECT relation,
           filled AND key IS NOT NULL AND count(*) OVER (PARTITION BY relation, key) = 1 AS passes
    FROM built
)
SELECT relation, count(passes) AS built_rows, count(*) FILTER (NOT passes) AS held_rows,
       count(*) FILTER (passes) AS published_rows
FROM (SELECT unnest(['mart_company_overview', 'mart_dividend_growth', 'mart_valuation',
                     'mart_sectors', 'mart_buy_signals']) AS relation)
LEFT JOIN judged USING (relation)
GROUP BY relation
