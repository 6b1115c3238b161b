-- uses: prices_upsert
SELECT date_trunc('month', price_date)::DATE AS month_start,
       count(*) AS bars_before,
       count(*) FILTER (NOT kept) AS expired_bars,
       count(*) FILTER (kept) AS kept_bars,
       count(update_id) FILTER (kept) AS updated_bars,
       count(DISTINCT ticker) FILTER (kept) AS ticker_count,
       sum(close_price) FILTER (kept) AS close_sum
FROM (SELECT *, price_date >= DATE '2016-06-06' AS kept FROM prices_upsert)
GROUP BY month_start
