SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL
