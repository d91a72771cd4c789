-- uses: articles_base
SELECT url, source_name, title, description, published_at, country, category, domain, language, social_image, source_system FROM display
