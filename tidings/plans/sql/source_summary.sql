-- uses: articles_base
SELECT source_system, count(*) AS articles FROM merged GROUP BY ROLLUP (source_system)
