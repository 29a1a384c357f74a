-- uses: clean_filings, census_regions
SELECT f.*,
       (left(naics_code, 2) IN ('33', '51', '52', '54', '61'))::INT AS is_stem,
       coalesce(r.region, 'Other') AS region,
       (continuing_approval + continuing_denial) / total_petitions AS share_continuing,
       (initial_approval + initial_denial) / total_petitions AS share_initial,
       ln(1 + total_petitions) AS log_petitions,
       CASE WHEN total_petitions = 1 THEN 'single' WHEN total_petitions <= 5 THEN 'small'
            WHEN total_petitions <= 25 THEN 'medium' WHEN total_petitions <= 100 THEN 'large'
            ELSE 'mega' END AS size_bucket,
       (sum(total_petitions) OVER (PARTITION BY employer))::BIGINT AS employer_total,
       ln(1 + employer_total) AS log_employer_total,
       (approval_rate >= 0.999)::INT AS near_perfect,
       (total_denials > 0)::INT AS any_denial
FROM clean_filings f LEFT JOIN census_regions r ON f.state = r.state
