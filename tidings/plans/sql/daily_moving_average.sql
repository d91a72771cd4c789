-- uses: articles_base
, d AS (SELECT CAST(published_at AS DATE) AS date, count(*) AS articles FROM clean WHERE published_at IS NOT NULL GROUP BY 1)
SELECT date, articles,
    CASE WHEN count(*) OVER w = 3 THEN avg(articles) OVER w END AS moving_avg_3
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
