-- uses: standardized_filings
SELECT * FROM standardized_filings WHERE total_petitions > 0 AND length(state) = 2
