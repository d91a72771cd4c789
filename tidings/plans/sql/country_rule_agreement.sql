-- uses: articles_base
, pairs AS (
    SELECT d.country AS given_country, CASE WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'pakistan') THEN 'Pakistan' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'india') THEN 'India' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'china') THEN 'China' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'turkey') THEN 'Turkey' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'iran') THEN 'Iran' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'israel') THEN 'Israel' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'gaza') OR contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'palestine') THEN 'Palestine' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'ukraine') THEN 'Ukraine' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'russia') THEN 'Russia' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'syria') THEN 'Syria' WHEN contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'usa') OR contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'united states') OR contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'america') OR contains(lower(coalesce(c.title, '') || ' ' || coalesce(c.description, '')), 'washington') THEN 'United States' ELSE 'Other' END AS rule_country
    FROM display d JOIN clean c USING (url)
)
SELECT given_country, rule_country, count(*) AS articles FROM pairs GROUP BY ALL
