-- uses: articles_base
SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, url) AS position, url, title, published_at, category, source_system FROM clean WHERE category = 'geopolitics'
