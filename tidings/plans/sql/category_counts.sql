-- uses: articles_base
SELECT category, count(*) AS count FROM clean GROUP BY 1
