-- uses: city_filings
SELECT * FROM city_filings
