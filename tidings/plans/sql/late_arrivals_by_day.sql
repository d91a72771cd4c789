-- uses: articles_base
SELECT CAST(published_at AS DATE) AS date, count(*) AS articles, count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(published_at) > CAST(259200000000 AS BIGINT)) AS late FROM clean WHERE fetched_at IS NOT NULL GROUP BY 1
