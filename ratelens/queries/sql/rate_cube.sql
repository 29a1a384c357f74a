-- uses: filing_features
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(fiscal_year) = 0, 'fiscal_year', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(naics_code) = 0, 'naics_code', NULL),
           if(grouping(size_bucket) = 0, 'size_bucket', NULL)), ''), 'all') AS grouped_by,
       fiscal_year, region, naics_code, size_bucket,
       count(*) AS n_filings, count(DISTINCT employer) AS n_employers,
       sum(total_petitions)::BIGINT AS petitions, sum(total_approvals)::BIGINT AS approvals,
       approvals / petitions AS approval_rate
FROM filing_features
GROUP BY CUBE (fiscal_year, region, naics_code, size_bucket)
HAVING count(*) > 0
