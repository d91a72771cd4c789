-- uses: articles_base
SELECT file_path, line_no, source_name, title, description, url, published_at, fetched_at, country, category, domain, language, social_image, source_system FROM scanned
