-- uses: articles_base
, d AS (SELECT CAST(published_at AS DATE) AS date, count(*) AS n FROM clean WHERE published_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT cal.date, coalesce(d.n, 0) AS articles FROM cal LEFT JOIN d USING (date)
