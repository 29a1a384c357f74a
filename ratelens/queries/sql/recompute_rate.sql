-- uses: standardized_filings
SELECT filing_id, total_petitions, approval_rate FROM standardized_filings
