-- uses: tidy_enrichment
SELECT *,
       CASE WHEN avg_wage > -1 THEN ln(1 + avg_wage) END AS log_wage,
       CASE WHEN population > -1 THEN ln(1 + population) END AS log_population,
       CASE WHEN density > -1 THEN ln(1 + density) END AS log_density,
       CASE WHEN avg_rent > -1 THEN ln(1 + avg_rent) END AS log_rent,
       CASE WHEN lca_applications > -1 THEN ln(1 + lca_applications) END AS log_lca
FROM (
    SELECT state, city,
           avg(wage) FILTER (wage <= 500000) AS avg_wage,
           coalesce(sum(lca_applications), 0)::BIGINT AS lca_applications,
           any_value(population ORDER BY source_order) AS population,
           any_value(density ORDER BY source_order) AS density,
           any_value(avg_rent_2022 ORDER BY source_order) AS avg_rent,
           any_value(employed_pct ORDER BY source_order) AS employed_pct,
           any_value(unemployed_z ORDER BY source_order) AS unemployed_z
    FROM tidy_enrichment
    GROUP BY state, city
)
