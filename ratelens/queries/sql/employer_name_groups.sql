-- uses: clean_filings
WITH RECURSIVE named AS (
    SELECT * FROM clean_filings WHERE employer NOT IN ('UNKNOWN', 'NAN', '')
), uses AS (
    SELECT DISTINCT employer, tax_id, zip FROM named WHERE tax_id <> ''
), links AS (
    SELECT DISTINCT a.employer AS one, b.employer AS other FROM uses a
    JOIN uses b USING (tax_id, zip)
), reach(employer, reached) AS (
    SELECT employer, employer FROM named
    UNION
    SELECT employer, other FROM reach JOIN links ON one = reached
)
SELECT employer, group_name, count(*) OVER (PARTITION BY group_name) AS n_names, petitions,
       (sum(petitions) OVER (PARTITION BY group_name))::BIGINT AS group_petitions
FROM (SELECT employer, min(reached) AS group_name FROM reach GROUP BY employer)
JOIN (SELECT employer, sum(total_petitions)::BIGINT AS petitions
    FROM named GROUP BY employer) USING (employer)
