-- uses: standardized_filings
SELECT filing_id, employer, state, city FROM standardized_filings
