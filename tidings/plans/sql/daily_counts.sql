-- uses: articles_base
SELECT CAST(published_at AS DATE) AS date, count(*) AS articles FROM clean WHERE published_at IS NOT NULL GROUP BY 1
