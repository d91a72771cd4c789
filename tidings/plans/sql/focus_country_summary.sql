-- uses: articles_base
SELECT country, count(*) AS articles FROM (
    SELECT CASE WHEN c = '' THEN 'Unknown' WHEN c IN ('us', 'usa') THEN 'United States' ELSE c END AS country
    FROM (SELECT regexp_replace(coalesce(country, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS c FROM clean)
) WHERE country IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States') GROUP BY country
