-- uses: clean_filings
SELECT state, fiscal_year, count(*) AS n_filings,
       sum(total_petitions)::BIGINT AS petitions, sum(total_approvals)::BIGINT AS approvals,
       approvals / petitions AS approval_rate,
       avg((f.approval_rate >= 0.999)::INT) AS near_perfect_share
FROM clean_filings f
GROUP BY state, fiscal_year
