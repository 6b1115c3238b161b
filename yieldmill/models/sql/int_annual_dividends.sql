WITH records AS (
    SELECT ticker, list({'year': paid_in, 'total': total, 'payments': payments} ORDER BY paid_in)
               AS years
    FROM (SELECT ticker, year(date) AS paid_in, sum(amount) AS total, count(*) AS payments
          FROM raw_dividends WHERE amount > 0 GROUP BY ALL)
    GROUP BY ticker
)
SELECT ticker, years[place].year AS dividend_year, years[place].total AS annual_dividend,
       years[place].payments AS payment_count, years[place - 1].total AS prior_year_dividend,
       round(100 * (annual_dividend / prior_year_dividend - 1), 2) AS yoy_growth_pct
FROM (SELECT *, generate_subscripts(years, 1) AS place FROM records)
