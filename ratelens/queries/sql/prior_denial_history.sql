-- uses: clean_filings
WITH years AS (
    SELECT employer, fiscal_year AS year, sum(total_petitions) AS petitions,
           sum(total_approvals) AS approvals, sum(total_denials) AS denials,
           bool_or(total_denials > 0) AS any_denial
    FROM clean_filings
    WHERE employer NOT IN ('UNKNOWN', 'NAN', '')
    GROUP BY ALL
)
SELECT filing_id, fiscal_year, approval_rate,
       coalesce(sum(petitions), 0)::BIGINT AS prior_petitions,
       coalesce(sum(denials), 0)::BIGINT AS prior_denials,
       sum(approvals) / sum(petitions) AS prior_rate,
       max(year) AS last_year,
       arg_max(approvals / petitions, year) AS last_rate,
       max(year) FILTER (any_denial) AS last_denial_year
FROM clean_filings f LEFT JOIN years y ON f.employer = y.employer AND y.year < f.fiscal_year
GROUP BY filing_id, fiscal_year, approval_rate
