-- uses: wage_rate_points
SELECT count(*) AS n,
       CASE WHEN count(DISTINCT avg_wage) > 1 AND count(DISTINCT approval_rate) > 1
            THEN corr(avg_wage, approval_rate) END AS r
FROM wage_rate_points
