-- uses: city_merged
SELECT (SELECT count(*) FROM city_filings) AS n_filing_cities,
       (SELECT count(*) FROM city_enrichment) AS n_enrichment_cities,
       (SELECT count(*) FROM city_join) AS n_matched_cities,
       (SELECT count(*) FROM city_merged) AS n_merged_cities,
       *, merged_petitions / nullif(petitions, 0) AS coverage
FROM (
    SELECT (SELECT coalesce(sum(total_petitions), 0)::BIGINT FROM city_filings) AS petitions,
           (SELECT coalesce(sum(total_petitions), 0)::BIGINT FROM city_merged) AS merged_petitions
)
