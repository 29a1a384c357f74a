SELECT * FROM filings_raw
