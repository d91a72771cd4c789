-- uses: articles_base
SELECT url, (coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, '')) AS text FROM clean
