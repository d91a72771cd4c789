-- uses: articles_base
SELECT country AS value, count(*) AS articles FROM clean WHERE country IS NOT NULL GROUP BY 1
