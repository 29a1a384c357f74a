-- uses: filing_features
SELECT state, city,
       sum(f.total_petitions)::BIGINT AS total_petitions,
       sum(f.total_approvals)::BIGINT AS total_approvals,
       sum(total_denials)::BIGINT AS total_denials,
       count(DISTINCT employer) AS n_employers,
       avg(is_stem) AS share_stem,
       avg(share_continuing) AS share_continuing,
       min(region) AS region,
       sum(f.total_approvals) / sum(f.total_petitions) AS approval_rate,
       ln(1 + sum(f.total_petitions)) AS log_petitions,
       ln(1 + n_employers) AS log_employers
FROM filing_features f
GROUP BY state, city
