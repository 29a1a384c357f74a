-- uses: filing_features
SELECT filing_id, [
    'cat__state_' || if(count(*) OVER (PARTITION BY state) >= 20, state, 'infrequent'),
    'cat__naics_code_' || if(count(*) OVER (PARTITION BY naics_code) >= 20, naics_code,
        'infrequent'),
    'cat__region_' || if(count(*) OVER (PARTITION BY region) >= 20, region, 'infrequent'),
    'cat__size_bucket_' || if(count(*) OVER (PARTITION BY size_bucket) >= 20, size_bucket,
        'infrequent')
] AS ones
FROM filing_features
