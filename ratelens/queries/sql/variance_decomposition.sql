-- uses: filing_features
WITH gaps AS (
    SELECT name, level, approval_rate,
           avg(approval_rate) OVER (PARTITION BY name, level) - avg(approval_rate) OVER () AS gap
    FROM filing_features UNPIVOT (level FOR name IN (state, region, naics_code, size_bucket))
)
SELECT name AS "grouping",
       CASE WHEN count(DISTINCT approval_rate) > 1
            THEN avg(gap * gap) / var_samp(approval_rate) END AS between_variance_share,
       count(DISTINCT level) AS n_groups
FROM unnest(['state', 'region', 'naics_code', 'size_bucket']) t(name) LEFT JOIN gaps USING (name)
GROUP BY name
