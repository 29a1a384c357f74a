-- uses: census_regions
WITH filings_raw AS (SELECT DISTINCT * REPLACE (update_id AS filing_id) FROM filing_updates)
SELECT date_trunc('week', issued_at)::DATE AS week_start, coalesce(r.region, 'Other') AS region,
       count(*) AS n_updates, count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (received_at > issued_at + INTERVAL 168 HOUR) AS n_late,
       coalesce(sum(total_petitions)
           FILTER (NOT withdrawn AND total_petitions > 0 AND length(s.state) = 2),
           0)::BIGINT AS petitions
FROM filings_raw
JOIN ({standardized_filings}) s USING (filing_id)
LEFT JOIN census_regions r ON r.state = s.state
GROUP BY ALL
