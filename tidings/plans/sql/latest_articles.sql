-- uses: articles_base
SELECT CAST(row_number() OVER (ORDER BY published_at DESC NULLS LAST, url) AS INTEGER) AS position, * FROM clean QUALIFY position <= 10
