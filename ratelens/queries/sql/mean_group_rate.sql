-- uses: rate_by_state
SELECT avg(approval_rate) AS mean_group_rate FROM rate_by_state
