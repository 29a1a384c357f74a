-- uses: city_enrichment
SELECT state, city, avg_wage, population, density, avg_rent, employed_pct
FROM city_enrichment
WHERE avg_wage + population + density + avg_rent + employed_pct IS NOT NULL
