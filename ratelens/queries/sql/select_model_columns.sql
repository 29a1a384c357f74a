-- uses: filing_features
SELECT filing_id, share_continuing, log_petitions, log_employer_total, is_stem,
       state, naics_code, region, size_bucket, approval_rate
FROM filing_features
