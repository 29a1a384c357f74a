-- uses: filing_features
SELECT filing_id, employer, employer_total FROM filing_features
