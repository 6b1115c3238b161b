-- uses: first_listed_companies as companies, extract_run
SELECT line_no, ticker, status, price_rows, dividend_rows
FROM companies
JOIN extract_run USING (ticker)
