-- uses: rate_by_state
SELECT side, state, position, petitions, approval_rate,
       (SELECT avg(approval_rate) FROM rate_by_state) AS mean_group_rate
FROM (
    (SELECT 'lowest' AS side, * FROM rate_by_state ORDER BY position LIMIT 10)
    UNION ALL
    (SELECT 'highest', * FROM rate_by_state ORDER BY position DESC LIMIT 10)
)
