-- uses: filing_features
SELECT filing_id, total_petitions, size_bucket FROM filing_features
