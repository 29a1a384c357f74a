-- uses: tidy_enrichment
SELECT state, city, indicator, count(*) AS n_values, count(DISTINCT value) AS n_distinct,
       min(value) AS lowest, max(value) AS highest, chosen,
       count(*) FILTER (value = chosen) AS n_chosen
FROM (
    SELECT *, first(value) OVER (PARTITION BY state, city,
           indicator ORDER BY source_order) AS chosen
    FROM tidy_enrichment
    UNPIVOT (value FOR indicator IN (population, density, avg_rent_2022, employed_pct,
        unemployed_z))
)
GROUP BY state, city, indicator, chosen
HAVING n_distinct > 1
