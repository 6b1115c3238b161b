-- uses: daily_closes
SELECT daily_closes.*, extracted_at AS snapshot_at,
       if(trailing_eps > 0, close_price / trailing_eps, NULL) AS price_to_earnings,
       if(book_value > 0, close_price / book_value, NULL) AS price_to_book,
       dividend_rate / close_price AS indicated_yield
FROM daily_closes
ASOF LEFT JOIN fundamentals_history AS known
    ON known.ticker = daily_closes.ticker AND price_date::TIMESTAMP > extracted_at
