-- uses: city_merged
SELECT (10 * place // n + 1)::INT AS decile, count(*) AS n_cities,
       min(avg_wage) AS min_wage, max(avg_wage) AS max_wage,
       sum(total_petitions)::BIGINT AS petitions,
       sum(total_approvals) / petitions AS pooled_rate,
       avg(approval_rate) AS mean_city_rate
FROM (
    SELECT *, row_number() OVER (ORDER BY avg_wage, state, city) - 1 AS place, count(*) OVER () AS n
    FROM city_merged
)
GROUP BY decile
