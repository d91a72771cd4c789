-- uses: articles_base
SELECT url, count(*) AS copies, count(DISTINCT title) AS titles, count(DISTINCT source_system) AS feeds FROM candidates GROUP BY url HAVING count(DISTINCT title) > 1
