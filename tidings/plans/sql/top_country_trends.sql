-- uses: articles_base
, per_day AS (SELECT country, CAST(published_at AS DATE) AS date, count(*) AS n FROM clean GROUP BY 1, 2),
top AS (SELECT country FROM per_day GROUP BY country ORDER BY sum(n) DESC, country LIMIT 5),
days AS (SELECT DISTINCT date FROM per_day WHERE country IN (SELECT country FROM top))
SELECT days.date, top.country, coalesce(p.n, 0) AS articles
FROM days CROSS JOIN top LEFT JOIN per_day p ON p.date = days.date AND p.country = top.country
