-- uses: city_merged
WITH points AS (
    SELECT indicator, outcome, x, y
    FROM (SELECT COLUMNS(* EXCLUDE (state, city, region))::DOUBLE FROM city_merged)
    UNPIVOT (x FOR indicator IN (avg_wage, lca_applications, population, density, avg_rent,
                                 employed_pct, unemployed_z))
    UNPIVOT (y FOR outcome IN (approval_rate, total_petitions))
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
              (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM points
    WINDOW by_x AS (PARTITION BY indicator, outcome ORDER BY x),
           by_y AS (PARTITION BY indicator, outcome ORDER BY y)
), pairs AS (
    SELECT indicator, unnest(['approval_rate', 'total_petitions']) AS outcome
    FROM unnest(['avg_wage', 'lca_applications', 'population', 'density', 'avg_rent',
                 'employed_pct', 'unemployed_z']) t(indicator)
)
SELECT indicator, outcome, count(x) AS n,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x_rank, y_rank), NULL) AS spearman
FROM pairs LEFT JOIN ranked USING (indicator, outcome)
GROUP BY indicator, outcome
