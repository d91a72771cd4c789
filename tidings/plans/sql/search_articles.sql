-- uses: articles_base
SELECT url, title FROM display WHERE regexp_matches(title || ' ' || description || ' ' || category || ' ' || country, '(?i)gaza|palestine')
