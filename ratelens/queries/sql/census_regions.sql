-- The states of the four regions of the US Census Bureau.
SELECT unnest(string_split(states, ' ')) AS state, region
FROM (VALUES ('Northeast', 'CT MA ME NH NJ NY PA RI VT'),
             ('Midwest', 'IA IL IN KS MI MN MO ND NE OH SD WI'),
             ('South', 'AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV'),
             ('West', 'AK AZ CA CO HI ID MT NM NV OR UT WA WY')) t(region, states)
