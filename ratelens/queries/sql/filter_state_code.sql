-- uses: standardized_filings
SELECT filing_id, state FROM standardized_filings WHERE length(state) = 2
