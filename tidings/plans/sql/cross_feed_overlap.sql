-- uses: articles_base
SELECT feeds, count(*) AS urls FROM (SELECT url, array_to_string(list_sort(list_distinct(list(source_system))), '+') AS feeds FROM merged GROUP BY url) GROUP BY feeds
