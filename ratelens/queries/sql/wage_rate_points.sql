-- uses: city_merged
SELECT state, city, avg_wage, approval_rate, total_petitions FROM city_merged
WHERE total_petitions >= 10
