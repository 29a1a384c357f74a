-- uses: filing_features
SELECT filing_id, approval_rate,
       avg(approval_rate) OVER (PARTITION BY state) AS state_mean,
       avg(approval_rate) OVER (PARTITION BY region) AS region_mean,
       avg(approval_rate) OVER (PARTITION BY naics_code) AS naics_mean,
       avg(approval_rate) OVER (PARTITION BY size_bucket) AS size_mean
FROM filing_features
