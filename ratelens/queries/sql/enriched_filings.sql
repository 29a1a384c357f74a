-- uses: clean_filings, city_enrichment
SELECT filing_id, f.state, f.city, approval_rate, e.city IS NOT NULL AS matched,
       avg_wage, population, density, avg_rent, employed_pct, unemployed_z,
       (sum(total_approvals) OVER place - sum(total_approvals) OVER own)
           / nullif(sum(total_petitions) OVER place - sum(total_petitions) OVER own, 0) AS peer_rate
FROM clean_filings f LEFT JOIN city_enrichment e ON e.state = f.state AND e.city = f.city
WINDOW place AS (PARTITION BY f.state, f.city), own AS (PARTITION BY f.state, f.city, employer)
