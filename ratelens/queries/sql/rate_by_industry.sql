-- uses: clean_filings
SELECT *, row_number() OVER (ORDER BY approval_rate, naics_label) AS position,
       avg(approval_rate) OVER () AS mean_group_rate
FROM (
    SELECT naics_label, left(naics_label, 45) AS short_label,
           sum(total_petitions)::BIGINT AS petitions,
           sum(total_approvals)::BIGINT AS approvals, approvals / petitions AS approval_rate
    FROM clean_filings
    WHERE naics_label IS NOT NULL
    GROUP BY naics_label
    HAVING petitions >= 100
)
