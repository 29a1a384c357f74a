-- uses: clean_filings
SELECT employer, count(*) AS n_filings, sum(total_petitions)::BIGINT AS petitions,
       sum(total_approvals) / petitions AS approval_rate, count(DISTINCT (state, city)) AS n_cities,
       min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       first(naics_code ORDER BY in_industry DESC, naics_code) AS main_naics_code
FROM (
    SELECT *, sum(total_petitions) OVER (PARTITION BY employer, naics_code) AS in_industry
    FROM clean_filings
)
WHERE employer NOT IN ('UNKNOWN', 'NAN', '')
GROUP BY employer
