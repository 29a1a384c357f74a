-- uses: standardized_filings
SELECT filing_id, COLUMNS('_(approval|denial)s?$') FROM standardized_filings
