-- uses: filing_features
WITH gaps AS (
    SELECT fiscal_year, name, level, approval_rate,
           avg(approval_rate) OVER (PARTITION BY fiscal_year, name, level)
               - avg(approval_rate) OVER (PARTITION BY fiscal_year) AS gap
    FROM filing_features
    UNPIVOT INCLUDE NULLS (level FOR name IN (state, region, naics_code, size_bucket, zip3,
        employer))
    WHERE fiscal_year IS NOT NULL
)
SELECT fiscal_year, name AS "grouping", count(*) AS n_filings, count(DISTINCT level) AS n_groups,
       CASE WHEN count(DISTINCT approval_rate) > 1
            THEN avg(gap * gap) FILTER (level IS NOT NULL) / var_samp(approval_rate)
       END AS between_variance_share,
       CASE WHEN n_groups > 0 THEN (n_groups - 1) / n_filings END AS chance_share
FROM gaps
GROUP BY fiscal_year, name
