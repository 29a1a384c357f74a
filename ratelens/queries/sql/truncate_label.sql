-- uses: rate_by_industry
SELECT naics_label, short_label FROM rate_by_industry
