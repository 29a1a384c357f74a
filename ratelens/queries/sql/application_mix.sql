-- uses: filing_features
SELECT filing_id, share_initial, share_continuing FROM filing_features
