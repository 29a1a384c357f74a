-- uses: city_join
SELECT * FROM city_join WHERE avg_wage + population + density + avg_rent + employed_pct IS NOT NULL
