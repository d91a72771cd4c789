-- uses: articles_base
, chosen AS (
    SELECT file_path, line_no, list_contains(string_split(header, ','), 'topic_country') AS used_topic,
        regexp_replace(CASE WHEN list_contains(string_split(header, ','), 'topic_country') THEN topic_country ELSE country END,
            '^[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t-\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS v
    FROM landed
)
SELECT file_path, line_no,
    CASE WHEN v IS NULL OR v = '' THEN 'Unknown' WHEN NOT used_topic AND v IN ('us', 'usa') THEN 'United States' ELSE v END AS resolved_country,
    used_topic
FROM chosen
