-- uses: filing_features
SELECT filing_id, near_perfect, any_denial FROM filing_features
