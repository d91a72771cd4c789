-- uses: articles_base
SELECT DISTINCT file_path, line_no, title, url FROM (SELECT DISTINCT * FROM landed)
