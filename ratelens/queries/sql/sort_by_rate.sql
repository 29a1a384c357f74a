-- uses: city_filings
SELECT state, city, total_petitions AS petitions, total_approvals AS approvals, approval_rate,
       row_number() OVER (ORDER BY approval_rate, state, city) AS position
FROM city_filings
