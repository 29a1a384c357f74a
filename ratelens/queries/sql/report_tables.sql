-- uses: rate_by_state, rate_by_industry, variance_decomposition
SELECT 'approval_by_state' AS report, position, state AS label, petitions, approvals, approval_rate
FROM rate_by_state
UNION ALL
SELECT 'approval_by_industry', position, naics_label, petitions, approvals, approval_rate
FROM rate_by_industry
UNION ALL BY NAME
SELECT 'variance_decomposition' AS report,
       list_position(['state', 'region', 'naics_code', 'size_bucket'], "grouping") AS position,
       "grouping" AS label, between_variance_share, n_groups
FROM variance_decomposition
