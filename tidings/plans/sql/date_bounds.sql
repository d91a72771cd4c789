-- uses: articles_base
SELECT min(published_at) AS earliest, max(published_at) AS latest FROM clean
