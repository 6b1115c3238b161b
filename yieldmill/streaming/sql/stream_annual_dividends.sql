-- uses: updated_payments
SELECT *
FROM (SELECT ticker, year(dividend_date) AS dividend_year, count(*) AS updated_days
      FROM payment_decisions GROUP BY ALL) AS touched,
     LATERAL (SELECT round(coalesce(sum(amount), 0), 6) AS stored_total
              FROM dated_payments
              WHERE ticker = touched.ticker AND year(dividend_date) = dividend_year),
     LATERAL (SELECT round(coalesce(sum(amount), 0), 6) AS annual_dividend,
                     count(*) AS payment_count
              FROM updated_payments
              WHERE ticker = touched.ticker AND year(dividend_date) = dividend_year)
