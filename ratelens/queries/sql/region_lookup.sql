-- uses: filing_features
SELECT filing_id, state, region FROM filing_features
