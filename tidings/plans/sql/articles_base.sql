WITH landed AS (
    SELECT file_path, line_no, header,
        CASE WHEN source_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE source_name END AS source_name,
        CASE WHEN author IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE author END AS author,
        CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
        CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END AS description,
        CASE WHEN url IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE url END AS url,
        CASE WHEN published_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE published_at END AS published_at,
        CASE WHEN fetched_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fetched_at END AS fetched_at,
        CASE WHEN country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
        CASE WHEN topic_country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE topic_country END AS topic_country,
        CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS category,
        CASE WHEN domain IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE domain END AS domain,
        CASE WHEN language IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE language END AS language,
        CASE WHEN social_image IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE social_image END AS social_image
    FROM article_rows
),
scanned AS (
    SELECT file_path, line_no,
        CASE WHEN list_contains(string_split(header, ','), 'source_name') THEN source_name END AS source_name,
        CASE WHEN list_contains(string_split(header, ','), 'title') THEN title END AS title,
        CASE WHEN list_contains(string_split(header, ','), 'description') THEN description END AS description,
        CASE WHEN list_contains(string_split(header, ','), 'url') THEN url END AS url,
        CASE WHEN list_contains(string_split(header, ','), 'published_at') THEN published_at END AS published_at,
        CASE WHEN list_contains(string_split(header, ','), 'fetched_at') THEN fetched_at END AS fetched_at,
        CASE WHEN list_contains(string_split(header, ','), 'country') THEN country END AS country,
        CASE WHEN list_contains(string_split(header, ','), 'category') THEN category END AS category,
        CASE WHEN list_contains(string_split(header, ','), 'domain') THEN domain END AS domain,
        CASE WHEN list_contains(string_split(header, ','), 'language') THEN language END AS language,
        CASE WHEN list_contains(string_split(header, ','), 'social_image') THEN social_image END AS social_image,
        CASE WHEN lower(regexp_extract(file_path, '([^/\\]*)$', 1)) LIKE '%gdelt%' THEN 'GDELT'
             WHEN lower(regexp_extract(file_path, '([^/\\]*)$', 1)) LIKE '%world%' THEN 'WorldNewsAPI'
             WHEN lower(regexp_extract(file_path, '([^/\\]*)$', 1)) LIKE '%news%' THEN 'NewsAPI'
             ELSE 'Unknown' END AS source_system,
        CASE WHEN list_contains(string_split(header, ','), 'topic_country') THEN topic_country END AS topic_country,
        list_contains(string_split(header, ','), 'topic_country') AS has_topic
    FROM landed
    WHERE regexp_extract(file_path, '([^/\\]*)$', 1) NOT IN ('combined_news.csv', 'cleaned_news.csv', 'old_combined.csv', 'old_cleaned.csv')
),
candidates AS (
    SELECT * REPLACE (
        regexp_replace(coalesce(title, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS title,
        regexp_replace(coalesce(url, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS url)
    FROM scanned
    WHERE regexp_replace(coalesce(title, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> ''
      AND regexp_replace(coalesce(url, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> ''
),
merged AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY url, source_system ORDER BY file_path, line_no) = 1
),
sentinel_free AS (
    SELECT * REPLACE (
        CASE WHEN source_name IN ('', 'nan', 'None') THEN NULL ELSE source_name END AS source_name,
        CASE WHEN title IN ('', 'nan', 'None') THEN NULL ELSE title END AS title,
        CASE WHEN description IN ('', 'nan', 'None') THEN NULL ELSE description END AS description,
        CASE WHEN category IN ('', 'nan', 'None') THEN NULL ELSE category END AS category)
    FROM merged
),
first_per_url AS (
    SELECT * FROM sentinel_free
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY file_path, line_no) = 1
),
parsed AS (
    SELECT *,
        timezone('UTC', TRY_CAST(CASE
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN published_at
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN replace(published_at, ' ', 'T') || 'Z'
            WHEN regexp_full_match(published_at, '\d{8}T\d{6}Z') THEN regexp_replace(published_at, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$', '\1-\2-\3T\4:\5:\6Z')
        END AS TIMESTAMPTZ)) AS published_ts,
        timezone('UTC', TRY_CAST(CASE
            WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN fetched_at
            WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN replace(fetched_at, ' ', 'T') || 'Z'
            WHEN regexp_full_match(fetched_at, '\d{8}T\d{6}Z') THEN regexp_replace(fetched_at, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$', '\1-\2-\3T\4:\5:\6Z')
            WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN fetched_at
        END AS TIMESTAMPTZ)) AS fetched_ts
    FROM first_per_url
),
clean AS (
    SELECT url, coalesce(source_name, 'Unknown') AS source_name, title,
        coalesce(description, 'No description') AS description,
        published_ts AS published_at, fetched_ts AS fetched_at,
        coalesce(country, 'Unknown') AS country, category, domain, language,
        coalesce(social_image, 'N/A') AS social_image, source_system
    FROM parsed
    WHERE title IS NOT NULL AND url IS NOT NULL AND published_ts IS NOT NULL
),
stripped AS (
    SELECT published_at,
        regexp_replace(coalesce(source_name, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_source_name,
        regexp_replace(coalesce(title, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_title,
        regexp_replace(coalesce(description, 'No description'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_description,
        regexp_replace(coalesce(country, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_country,
        regexp_replace(coalesce(category, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_category,
        regexp_replace(coalesce(domain, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_domain,
        regexp_replace(coalesce(language, 'unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_language,
        regexp_replace(coalesce(social_image, 'N/A'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_social_image,
        regexp_replace(coalesce(source_system, 'Unknown'), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_source_system,
        regexp_replace(coalesce(url, ''), '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS s_url
    FROM clean
),
display AS (
    SELECT
        s_url AS url,
        CASE WHEN s_source_name = '' THEN 'Unknown' ELSE s_source_name END AS source_name,
        s_title AS title,
        CASE WHEN s_description = '' THEN 'No description' ELSE s_description END AS description,
        published_at,
        CASE WHEN s_country = '' THEN 'Unknown' WHEN s_country IN ('us', 'usa') THEN 'United States' ELSE s_country END AS country,
        CASE WHEN s_category = '' THEN 'Unknown' ELSE s_category END AS category,
        CASE WHEN s_domain = '' THEN 'Unknown' ELSE s_domain END AS domain,
        CASE WHEN s_language = '' THEN 'unknown' ELSE s_language END AS language,
        CASE WHEN s_social_image = '' THEN 'N/A' ELSE s_social_image END AS social_image,
        CASE WHEN s_source_system = '' THEN 'Unknown' ELSE s_source_system END AS source_system
    FROM stripped
)
