-- uses: mart_buy_signals
SELECT *, row_number() OVER (PARTITION BY sector ORDER BY yield_premium_pct DESC, ticker)
           AS sector_rank,
       count(*) OVER (PARTITION BY sector) AS sector_candidates
FROM (SELECT DISTINCT ON (sector, ticker) sector, ticker, yield_premium_pct, payout_ratio_pct,
             cagr_5y_pct
      FROM mart_buy_signals
      WHERE sector IS NOT NULL AND yield_premium_pct IS NOT NULL
        AND payout_ratio_pct BETWEEN 0 AND 100 AND cagr_5y_pct > 0
      ORDER BY yield_premium_pct DESC, payout_ratio_pct)
