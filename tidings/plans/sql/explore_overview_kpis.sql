-- uses: articles_base
SELECT count(*) AS articles, count(DISTINCT source_system) AS sources, count(DISTINCT domain) AS domains, count(DISTINCT country) AS countries FROM display
