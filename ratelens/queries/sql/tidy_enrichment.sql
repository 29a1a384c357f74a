-- Enrichment rows with comparable keys and finite values.
SELECT source_order,
       upper(regexp_replace(employer_state, :outer_space, '', 'g')) AS state,
       upper(regexp_replace(employer_city, :outer_space, '', 'g')) AS city,
       lca_applications,
       if(isfinite(avg_annual_wage), avg_annual_wage, NULL) AS wage,
       if(isfinite(population), population, NULL) AS population,
       if(isfinite(density), density, NULL) AS density,
       if(isfinite(avg_rent_2022), avg_rent_2022, NULL) AS avg_rent_2022,
       if(isfinite(employed_pct), employed_pct, NULL) AS employed_pct,
       if(isfinite(unemployed_z), unemployed_z, NULL) AS unemployed_z
FROM enrichment_raw
