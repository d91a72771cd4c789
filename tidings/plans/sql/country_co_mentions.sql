-- uses: articles_base
, texts AS (
    SELECT date_trunc('week', published_at)::DATE + 6 AS week_end, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS t FROM clean
),
named AS (
    SELECT week_end, list_filter([
        CASE WHEN contains(t, 'china') THEN 'China' END,
        CASE WHEN contains(t, 'india') THEN 'India' END,
        CASE WHEN contains(t, 'iran') THEN 'Iran' END,
        CASE WHEN contains(t, 'israel') THEN 'Israel' END,
        CASE WHEN contains(t, 'pakistan') THEN 'Pakistan' END,
        CASE WHEN contains(t, 'gaza') OR contains(t, 'palestine') THEN 'Palestine' END,
        CASE WHEN contains(t, 'russia') THEN 'Russia' END,
        CASE WHEN contains(t, 'syria') THEN 'Syria' END,
        CASE WHEN contains(t, 'turkey') THEN 'Turkey' END,
        CASE WHEN contains(t, 'ukraine') THEN 'Ukraine' END,
        CASE WHEN contains(t, 'usa') OR contains(t, 'united states') OR contains(t, 'america') OR contains(t, 'washington') THEN 'United States' END
    ], lambda c: c IS NOT NULL) AS countries
    FROM texts
),
one AS (SELECT week_end, countries, unnest(countries) AS country_a FROM named),
both_named AS (SELECT week_end, country_a, unnest(countries) AS country_b FROM one)
SELECT week_end, country_a, country_b, count(*) AS articles FROM both_named WHERE country_a < country_b GROUP BY ALL
