-- uses: city_merged
SELECT 'raw' AS stage, count(*) AS n_rows, 17 AS n_columns FROM filings_raw
UNION ALL SELECT 'clean', count(*), 22 FROM clean_filings
UNION ALL SELECT 'features', count(*), 32 FROM filing_features
UNION ALL SELECT 'city_merged', count(*), 24 FROM city_merged
