-- uses: upsert_filings
WITH filings_raw AS (SELECT * EXCLUDE update_id FROM upsert_filings)
SELECT employer, count(*) AS n_filings, sum(total_petitions)::BIGINT AS employer_total,
       sum(total_approvals)::BIGINT AS approvals
FROM ({clean_filings})
GROUP BY employer
