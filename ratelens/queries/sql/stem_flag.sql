-- uses: filing_features
SELECT filing_id, naics_code, is_stem FROM filing_features
