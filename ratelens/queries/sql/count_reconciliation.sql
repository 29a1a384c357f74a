-- uses: clean_filings
WITH published AS (
    SELECT filing_id, try_cast(regexp_extract(approval_rate, :number, 1) AS DOUBLE) AS rate
    FROM filings_raw
)
SELECT filing_id,
       total_approvals - initial_approval - continuing_approval AS approval_gap,
       total_denials - initial_denial - continuing_denial AS denial_gap,
       if(abs(rate) < 1e12, rate, NULL) AS published_rate,
       approval_rate,
       coalesce(abs(published_rate - approval_rate) > 0.0001, false) AS rate_differs
FROM clean_filings JOIN published USING (filing_id)
WHERE approval_gap <> 0 OR denial_gap <> 0 OR rate_differs
