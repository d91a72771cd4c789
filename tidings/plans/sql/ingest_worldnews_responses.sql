WITH r AS (SELECT DISTINCT ON (run_id, request_seq) * FROM feed_responses),
runs AS (SELECT run_id, bool_or(is_primary AND status = 200) AS primary_ok FROM r GROUP BY run_id),
sel AS (
    SELECT r.run_id, r.request_seq, r.feed, r.fetched_at, r.body FROM r JOIN runs USING (run_id)
    WHERE CASE WHEN runs.primary_ok THEN r.is_primary AND r.status = 200 ELSE NOT r.is_primary AND r.status = 200 END
),
elems AS (
    SELECT run_id, request_seq, fetched_at, body, unnest(range(CAST(coalesce(json_array_length(body, '$.news'), 0) AS BIGINT))) AS pos
    FROM sel WHERE feed = 'worldnews' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
cand AS (
    SELECT run_id, request_seq, fetched_at, pos,
        json_extract_string(body, '$.news[' || pos || '].url') AS url,
        json_extract_string(body, '$.news[' || pos || '].source') AS source_name,
        json_extract_string(body, '$.news[' || pos || '].title') AS title,
        json_extract_string(body, '$.news[' || pos || '].text') AS description,
        json_extract_string(body, '$.news[' || pos || '].publish_date') AS p,
        json_extract_string(body, '$.news[' || pos || '].country') AS country,
        json_extract_string(body, '$.news[' || pos || '].language') AS language,
        json_extract_string(body, '$.news[' || pos || '].image') AS social_image
    FROM elems
)
SELECT url, source_name, title, description, CASE WHEN p IS NULL THEN NULL
        WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(p AS TIMESTAMPTZ))
        WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN timezone('UTC', TRY_CAST(replace(p, ' ', 'T') || 'Z' AS TIMESTAMPTZ))
        WHEN regexp_full_match(p, '\d{8}T\d{6}Z') THEN timezone('UTC', TRY_CAST(regexp_replace(p, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$', '\1-\2-\3T\4:\5:\6Z') AS TIMESTAMPTZ))
    END AS published_at,
    timezone('UTC', fetched_at) AS fetched_at, country, 'geopolitics' AS category, url AS domain, language, social_image,
    'WorldNewsAPI' AS source_system
FROM cand WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, run_id, request_seq, pos) = 1
