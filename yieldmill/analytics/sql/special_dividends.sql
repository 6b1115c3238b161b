-- uses: dated_payments
WITH once AS (SELECT DISTINCT * FROM dated_payments)
SELECT ticker, own.dividend_date, own.amount AS dividend_amount, count(*) AS neighbour_count,
       median(other.amount) AS usual_amount, own.amount / usual_amount AS multiple
FROM once AS own JOIN once AS other USING (ticker)
WHERE abs(own.dividend_date - other.dividend_date) <= 370
  AND (own.dividend_date <> other.dividend_date OR own.amount <> other.amount)
GROUP BY ticker, own.dividend_date, own.amount
HAVING neighbour_count >= 2 AND own.amount > 2 * usual_amount
