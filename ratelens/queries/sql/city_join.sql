-- uses: city_filings, city_enrichment
SELECT * FROM city_filings JOIN city_enrichment USING (state, city)
