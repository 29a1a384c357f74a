-- uses: tidy_enrichment
SELECT state, count(wage) AS n_wages, count(*) FILTER (wage > 500000) AS n_above_cap,
       max(wage) AS max_wage, avg(wage) AS mean_raw, avg(wage) FILTER (wage <= 500000) AS mean_kept,
       count(DISTINCT [city]) FILTER (lowest > 500000) AS n_cities_lost
FROM (SELECT *, min(wage) OVER (PARTITION BY state, city) AS lowest FROM tidy_enrichment)
GROUP BY state
