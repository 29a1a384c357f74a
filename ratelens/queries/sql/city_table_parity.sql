-- uses: city_merged, refresh_city_merged
WITH both_sides AS (
    SELECT state, city, region, COLUMNS(* EXCLUDE (state, city, region))::DOUBLE
    FROM (SELECT * FROM city_merged UNION ALL SELECT * FROM refresh_city_merged)
), differences AS (
    SELECT state, city, name
    FROM both_sides UNPIVOT INCLUDE NULLS (value
        FOR name IN (COLUMNS(* EXCLUDE (state, city, region))))
    GROUP BY ALL
    HAVING count(value) = 1 OR max(value) - min(value) > 0.000001
), names AS (
    SELECT state, city, list(name ORDER BY name) AS found FROM differences GROUP BY ALL
)
SELECT state, city,
       CASE WHEN r.region IS NULL THEN 'left_only' WHEN l.region IS NULL THEN 'right_only'
            WHEN found IS NULL THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN l.region = r.region THEN coalesce(found, []) END AS differing,
       l.approval_rate AS left_rate, r.approval_rate AS right_rate,
       coalesce(r.total_petitions, 0) - coalesce(l.total_petitions, 0) AS petitions_delta
FROM city_merged l FULL JOIN refresh_city_merged r USING (state, city)
LEFT JOIN names USING (state, city)
