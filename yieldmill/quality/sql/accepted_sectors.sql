SELECT unnest(['Health Care', 'Information Technology', 'Financials', 'Materials', 'Industrials',
               'Consumer Staples', 'Consumer Discretionary', 'Energy', 'Utilities',
               'Real Estate']) AS sector
