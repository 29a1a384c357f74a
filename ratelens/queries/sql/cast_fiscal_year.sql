-- uses: standardized_filings
SELECT filing_id, fiscal_year FROM standardized_filings
