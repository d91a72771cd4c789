-- uses: articles_base
SELECT CAST(row_number() OVER (ORDER BY articles DESC, value) AS INTEGER) AS rank, value, articles FROM (SELECT domain AS value, count(*) AS articles FROM display GROUP BY domain) QUALIFY rank <= 10
