-- uses: unmatched_cities
-- Two names are one edit apart if they agree before some place and after it.
SELECT u.state, u.city,
       first(e.city ORDER BY e.lca_applications DESC, e.city) AS suggested_city,
       count(*) AS n_candidates,
       u.total_petitions
FROM unmatched_cities u JOIN city_enrichment e ON e.state = u.state
WHERE u.reason = 'no_match' AND u.city NOT IN ('NAN', '') AND e.city <> ''
  AND abs(length(u.city) - length(e.city)) <= 1
  AND list_bool_or([
      left(u.city, i) = left(e.city, i)
      AND substr(u.city, i + 1 + (length(u.city) >= length(e.city))::INT)
        = substr(e.city, i + 1 + (length(e.city) >= length(u.city))::INT)
      FOR i IN range(length(u.city) + 1)])
GROUP BY u.state, u.city, u.total_petitions
