-- uses: articles_base
SELECT url, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pakistan') THEN 'Pakistan' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'india') THEN 'India' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') THEN 'China' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'turkey') THEN 'Turkey' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'iran') THEN 'Iran' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'israel') THEN 'Israel' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'palestine') THEN 'Palestine' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') THEN 'Ukraine' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') THEN 'Russia' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'syria') THEN 'Syria' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'usa') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'united states') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'america') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'washington') THEN 'United States' ELSE 'Other' END AS label FROM clean
