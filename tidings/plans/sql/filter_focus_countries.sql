-- uses: articles_base
, f AS (
    SELECT url, CASE WHEN c = '' THEN 'Unknown' WHEN c IN ('us', 'usa') THEN 'United States' ELSE c END AS country
    FROM (SELECT url, regexp_replace(coalesce(country, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS c FROM clean)
)
SELECT url, country FROM f
WHERE country IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States')
   OR NOT EXISTS (SELECT 1 FROM f WHERE country IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States'))
