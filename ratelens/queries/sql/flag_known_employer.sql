-- uses: standardized_filings
SELECT filing_id, employer, employer_known FROM standardized_filings
