-- uses: filing_features
WITH decisions AS (
    SELECT kind, employer, state, naics_code, fiscal_year,
           CASE WHEN employer_total = 1 THEN 'single' WHEN employer_total <= 5 THEN 'small'
                WHEN employer_total <= 25 THEN 'medium' WHEN employer_total <= 100 THEN 'large'
                ELSE 'mega' END AS employer_size,
           if(kind = 'initial', initial_approval, continuing_approval) AS granted,
           granted + if(kind = 'initial', initial_denial, continuing_denial) AS asked
    FROM filing_features, (VALUES ('initial'), ('continuing')) AS kinds(kind)
    WHERE employer NOT IN ('UNKNOWN', 'NAN', '') AND asked > 0
      AND least(initial_approval, initial_denial, continuing_approval, continuing_denial) >= 0
), compared AS (
    SELECT *, asked * (sum(granted) OVER peers / sum(asked) OVER peers) AS due
    FROM decisions
    WINDOW peers AS (PARTITION BY kind, state, naics_code, fiscal_year)
), employers AS (
    SELECT kind, employer_size, sum(asked) AS n, sum(granted) AS a, sum(due) AS e,
           sum(sum(granted)) OVER alike / nullif(sum(sum(due)) OVER alike, 0) AS ratio
    FROM compared
    GROUP BY kind, employer_size, employer
    WINDOW alike AS (PARTITION BY kind, employer_size)
)
SELECT kind, employer_size, count(*) AS n_employers, sum(n)::BIGINT AS petitions,
       sum(a)::BIGINT AS approvals, sum(e) AS expected, sum(a) / sum(n) AS approval_rate,
       approval_rate / nullif(max(sum(a) / sum(n)) OVER (PARTITION BY kind), 0) AS impact_ratio,
       max(ratio) AS adjusted_ratio,
       if(count(*) > 1, sqrt(sum((a - ratio * e) ^ 2)) / nullif(sum(e), 0), NULL) AS ratio_error
FROM employers
GROUP BY kind, employer_size
