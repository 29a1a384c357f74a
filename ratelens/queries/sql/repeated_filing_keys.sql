-- uses: clean_filings
WITH everything AS (
    SELECT employer, state, city, fiscal_year, count(*) AS n_rows,
           min(filing_id) AS first_filing_id, sum(total_petitions)::BIGINT AS petitions
    FROM clean_filings
    GROUP BY ALL
), once AS (
    SELECT employer, state, city, fiscal_year, count(*) AS n_versions,
           sum(total_petitions) AS petitions
    FROM (SELECT DISTINCT * EXCLUDE filing_id FROM clean_filings)
    GROUP BY ALL
)
SELECT e.*, n_versions, (e.petitions - o.petitions)::BIGINT AS surplus_petitions
FROM everything e JOIN once o USING (employer, state, city)
WHERE e.fiscal_year IS NOT DISTINCT FROM o.fiscal_year AND n_rows > 1
