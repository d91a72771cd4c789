-- uses: articles_base
SELECT url, country FROM clean WHERE country IN (SELECT country FROM clean WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 5)
