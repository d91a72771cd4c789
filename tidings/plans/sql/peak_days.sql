-- uses: articles_base
SELECT CAST(row_number() OVER (ORDER BY articles DESC, date) AS INTEGER) AS rank, date, articles FROM (SELECT CAST(published_at AS DATE) AS date, count(*) AS articles FROM clean GROUP BY 1) QUALIFY rank <= 5
