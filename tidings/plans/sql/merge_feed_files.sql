-- uses: articles_base
SELECT source_name, title, description, url, published_at, fetched_at, country, category, domain, language, social_image, source_system FROM merged
