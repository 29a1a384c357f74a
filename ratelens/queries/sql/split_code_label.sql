-- uses: standardized_filings
SELECT filing_id, naics, naics_code, naics_label FROM standardized_filings
