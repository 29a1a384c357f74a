-- uses: standardized_filings
SELECT filing_id, zip, zip3 FROM standardized_filings
