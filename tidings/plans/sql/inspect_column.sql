-- uses: articles_base
, s AS (SELECT file_path, line_no, country AS raw,
        regexp_replace(country, '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS v FROM scanned),
h AS (SELECT 'head' AS section, CAST(row_number() OVER (ORDER BY file_path, line_no) AS INTEGER) AS rank, raw AS value, CAST(NULL AS BIGINT) AS n FROM s QUALIFY rank <= 10),
d AS (SELECT 'distinct' AS section, CAST(row_number() OVER (ORDER BY fp, ln) AS INTEGER) AS rank, v AS value, CAST(NULL AS BIGINT) AS n
      FROM (SELECT v, arg_min(file_path, (file_path, line_no)) AS fp, arg_min(line_no, (file_path, line_no)) AS ln FROM s WHERE v IS NOT NULL GROUP BY v) QUALIFY rank <= 20),
t AS (SELECT 'top' AS section, CAST(row_number() OVER (ORDER BY cnt DESC, v NULLS LAST) AS INTEGER) AS rank, v AS value, cnt AS n
      FROM (SELECT v, count(*) AS cnt FROM s GROUP BY v) QUALIFY rank <= 20)
SELECT * FROM h UNION ALL SELECT * FROM d UNION ALL SELECT * FROM t
