-- uses: city_merged
SELECT * FROM city_merged
