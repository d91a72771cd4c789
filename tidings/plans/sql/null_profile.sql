-- uses: articles_base
SELECT column_name, nulls FROM (
    SELECT 'source_name' AS column_name, count(*) FILTER (WHERE source_name IS NULL) AS nulls FROM scanned
    UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM scanned
    UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM scanned
    UNION ALL SELECT 'url', count(*) FILTER (WHERE url IS NULL) FROM scanned
    UNION ALL SELECT 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM scanned
    UNION ALL SELECT 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM scanned
    UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM scanned
    UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM scanned
    UNION ALL SELECT 'domain', count(*) FILTER (WHERE domain IS NULL) FROM scanned
    UNION ALL SELECT 'language', count(*) FILTER (WHERE language IS NULL) FROM scanned
    UNION ALL SELECT 'social_image', count(*) FILTER (WHERE social_image IS NULL) FROM scanned
    UNION ALL SELECT 'source_system', count(*) FILTER (WHERE source_system IS NULL) FROM scanned
)
