-- uses: clean_filings
SELECT avg((approval_rate >= 0.999)::INT) AS near_perfect_share FROM clean_filings
