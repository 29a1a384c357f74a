-- uses: filing_features
WITH members AS (
    SELECT name, level, y
    FROM (SELECT approval_rate AS y, '' AS "none", state, region, naics_code, size_bucket,
                 state || city AS city, employer FROM filing_features)
    UNPIVOT (level FOR name IN ("none", state, region, naics_code, size_bucket, city, employer))
), predicted AS (
    SELECT name, y, count(*) OVER peers = 1 AS alone,
           if(alone, (sum(y) OVER everyone - y) / (count(*) OVER everyone - 1),
                     (sum(y) OVER peers - y) / (count(*) OVER peers - 1)) AS guess
    FROM members
    WINDOW peers AS (PARTITION BY name, level), everyone AS (PARTITION BY name)
)
SELECT name AS "grouping", count(*) AS n, count(*) FILTER (alone) AS n_alone,
       if(min(y) = max(y), 1, 1 - avg((y - guess) ^ 2) / var_pop(y)) AS r2,
       avg(abs(y - guess)) AS mae
FROM predicted
GROUP BY name
HAVING n > 1
