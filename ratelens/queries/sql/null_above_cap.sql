-- uses: tidy_enrichment
SELECT source_order, if(wage <= 500000, wage, NULL) AS avg_annual_wage FROM tidy_enrichment
