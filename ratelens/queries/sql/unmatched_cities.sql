-- uses: city_merged
SELECT f.state, f.city,
       if(e.city IS NULL, 'no_match', 'incomplete') AS reason,
       CASE WHEN e.city IS NOT NULL THEN list_where(
           ['avg_wage', 'population', 'density', 'avg_rent', 'employed_pct'],
           [e.avg_wage IS NULL, e.population IS NULL, e.density IS NULL, e.avg_rent IS NULL,
            e.employed_pct IS NULL]) END AS missing,
       f.total_petitions, f.approval_rate,
       f.total_petitions / (SELECT sum(total_petitions) FROM city_filings) AS petition_share
FROM city_filings f
ANTI JOIN city_merged USING (state, city)
LEFT JOIN city_enrichment e ON e.state = f.state AND e.city = f.city
