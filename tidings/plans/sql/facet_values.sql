-- uses: articles_base
SELECT DISTINCT facet, value FROM (SELECT 'source_system' AS facet, source_system AS value FROM display UNION ALL SELECT 'category', category FROM display UNION ALL SELECT 'country', country FROM display) WHERE value IS NOT NULL
