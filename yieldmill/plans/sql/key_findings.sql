-- uses: mart_dividend_growth, mart_buy_signals, mart_sectors
WITH scored AS (
    SELECT 'growers' AS list_name, ticker AS entry, cagr_5y_pct AS figure FROM mart_dividend_growth
    UNION ALL SELECT 'signals', ticker, yield_premium_pct FROM mart_buy_signals
    UNION ALL SELECT 'sectors', sector, company_count FROM mart_sectors
)
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY max(figure) DESC, entry))::INTEGER
           AS place,
       entry, max(figure) AS score
FROM scored
WHERE entry IS NOT NULL AND figure IS NOT NULL
GROUP BY list_name, entry
QUALIFY place <= 5
