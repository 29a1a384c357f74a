-- uses: recompute_rate
SELECT * FROM recompute_rate WHERE total_petitions > 0
