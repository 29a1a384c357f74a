-- uses: city_enrichment
SELECT state, city, population, density, avg_rent, employed_pct, unemployed_z FROM city_enrichment
