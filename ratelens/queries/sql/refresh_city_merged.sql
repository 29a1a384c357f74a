-- uses: upsert_filings
WITH filings_raw AS (SELECT * EXCLUDE update_id FROM upsert_filings)
SELECT * FROM ({city_merged})
