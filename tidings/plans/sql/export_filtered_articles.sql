-- uses: articles_base
SELECT d.url, d.source_name, d.title, d.description, d.published_at, clean.fetched_at, d.country, d.category, d.domain, d.language,
    d.social_image, d.source_system
FROM display d JOIN clean ON clean.url = d.url
