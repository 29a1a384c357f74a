-- uses: filing_features
SELECT filing_id, log_petitions, log_employer_total FROM filing_features
