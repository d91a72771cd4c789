-- uses: articles_base
, focus_filled AS (
    SELECT url, coalesce(source_name, 'Unknown') AS source_name, title, coalesce(description, 'No description') AS description,
        published_at,
        regexp_replace(coalesce(country, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS country,
        regexp_replace(coalesce(category, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS category,
        coalesce(domain, 'Unknown') AS domain, coalesce(language, 'unknown') AS language,
        coalesce(social_image, 'N/A') AS social_image,
        regexp_replace(coalesce(source_system, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS source_system
    FROM clean
), focus AS (
    SELECT url, source_name, title, description, published_at,
        CASE WHEN country = '' THEN 'Unknown' WHEN country IN ('us', 'usa') THEN 'United States' ELSE country END AS country,
        CASE WHEN category = '' THEN 'Unknown' ELSE category END AS category,
        domain, language, social_image,
        CASE WHEN source_system = '' THEN 'Unknown' ELSE source_system END AS source_system
    FROM focus_filled
)
SELECT * FROM focus
