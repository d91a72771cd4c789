-- uses: articles_base
SELECT url, published_at, source_system, source_name, title, category, country, domain FROM display
