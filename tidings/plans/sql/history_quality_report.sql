WITH history AS (
    SELECT
        CASE WHEN url IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE url END AS url,
        CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
        CASE WHEN published_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE published_at END AS published_at
    FROM article_history
)
SELECT count(*) AS rows, 14 AS columns,
    count(*) - (count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END)) AS duplicate_urls,
    count(*) FILTER (WHERE TRY_CAST(CASE
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN published_at
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN replace(published_at, ' ', 'T') || 'Z'
            WHEN regexp_full_match(published_at, '\d{8}T\d{6}Z') THEN regexp_replace(published_at, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$', '\1-\2-\3T\4:\5:\6Z')
        END AS TIMESTAMPTZ) IS NULL) AS invalid_dates,
    count(*) FILTER (WHERE title IS NULL OR regexp_replace(title, '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') = '') AS empty_titles
FROM history
