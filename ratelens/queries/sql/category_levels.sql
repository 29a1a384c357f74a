-- uses: filing_features
WITH counts AS (
    SELECT column_name, level, count(*) FILTER (NOT is_new) AS n_train,
           count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, coalesce(fiscal_year = max(fiscal_year) OVER (), false) AS is_new
        FROM filing_features)
    UNPIVOT (level FOR column_name IN (state, naics_code, region, size_bucket))
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_train > 0
            THEN 'cat__' || column_name || '_' || if(n_train >= 20, level,
                'infrequent') END AS feature,
       CASE WHEN n_train >= 20
            THEN count(*) FILTER (n_train >= 20) OVER (PARTITION BY column_name ORDER BY level) - 1
            WHEN n_train > 0 THEN count(*) FILTER (n_train >= 20) OVER (PARTITION BY column_name)
       END::INT AS slot
FROM counts
