-- uses: articles_base
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS INTEGER) AS position, file_path, line_no, title, url, published_at FROM scanned QUALIFY position <= 5
