-- uses: rate_by_industry
SELECT naics_label, petitions, approvals, approval_rate FROM rate_by_industry
