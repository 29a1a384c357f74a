-- uses: stream_rate_by_state
SELECT s.state, s.fiscal_year, s.petitions, s.approval_rate,
       one.approval_rate AS previous_rate,
       s.approval_rate - one.approval_rate AS rate_change,
       list_sum([s.approvals, one.approvals, two.approvals])
           / list_sum([s.petitions, one.petitions, two.petitions]) AS rate_3y,
       row_number() OVER (PARTITION BY s.fiscal_year ORDER BY s.approval_rate, s.state) AS position
FROM stream_rate_by_state s
LEFT JOIN stream_rate_by_state one ON one.state = s.state AND one.fiscal_year = s.fiscal_year - 1
LEFT JOIN stream_rate_by_state two ON two.state = s.state AND two.fiscal_year = s.fiscal_year - 2
WHERE s.fiscal_year IS NOT NULL
