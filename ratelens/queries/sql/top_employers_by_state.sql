-- uses: clean_filings
WITH employers AS (
    SELECT state, employer, sum(total_petitions)::BIGINT AS petitions,
           sum(total_approvals) AS approvals,
           sum(sum(total_petitions)) OVER (PARTITION BY state) AS all_petitions,
           sum(sum(total_approvals)) OVER (PARTITION BY state) AS all_approvals
    FROM clean_filings
    GROUP BY state, employer
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY petitions DESC, employer))::INT
       AS rank,
       employer, petitions, approvals / petitions AS approval_rate,
       petitions / all_petitions AS state_share,
       (all_approvals - approvals) / nullif(all_petitions - petitions, 0) AS rate_of_others
FROM employers
WHERE employer NOT IN ('UNKNOWN', 'NAN', '')
QUALIFY rank <= 10
