-- uses: filing_features
SELECT (SELECT count(*) FROM filings_raw) AS n_raw, count(*) AS n_filings,
       count(DISTINCT state) AS n_states, count(DISTINCT naics_code) AS n_industries,
       count(DISTINCT employer) AS n_employers,
       avg(approval_rate) AS mean_rate, stddev_samp(approval_rate) AS std_rate,
       sum(total_approvals) / sum(total_petitions) AS pooled_rate,
       avg(near_perfect) AS near_perfect_share, avg(any_denial) AS any_denial_share
FROM filing_features
