-- uses: clean_filings
SELECT *, row_number() OVER (ORDER BY approval_rate, state) AS position
FROM (
    SELECT state, sum(total_petitions)::BIGINT AS petitions,
           sum(total_approvals)::BIGINT AS approvals, approvals / petitions AS approval_rate
    FROM clean_filings
    GROUP BY state
)
