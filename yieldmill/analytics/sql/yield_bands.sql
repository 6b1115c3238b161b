-- uses: trailing_yield_daily
SELECT ticker, count(*) AS day_count, quantile_cont(trailing_yield, 0.1) AS yield_p10,
       quantile_cont(trailing_yield, 0.5) AS yield_p50,
       quantile_cont(trailing_yield, 0.9) AS yield_p90,
       latest_yield, count(*) FILTER (trailing_yield < latest_yield) / count(*) AS share_below,
       CASE WHEN share_below >= 0.9 THEN 'cheap' WHEN share_below < 0.1 THEN 'dear' ELSE 'fair' END
           AS band
FROM (SELECT *, arg_max(trailing_yield, price_date) OVER (PARTITION BY ticker) AS latest_yield
      FROM trailing_yield_daily
      WHERE price_date BETWEEN DATE '2021-05-09' AND DATE '2026-05-08')
GROUP BY ticker, latest_yield
