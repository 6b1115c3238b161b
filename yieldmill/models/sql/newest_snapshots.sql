SELECT DISTINCT ON (ticker) * FROM raw_fundamentals ORDER BY extracted_at DESC
