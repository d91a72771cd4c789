-- uses: articles_base
, p AS (
    SELECT url, source_system, timezone('UTC', TRY_CAST(CASE
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN published_at
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN replace(published_at, ' ', 'T') || 'Z'
            WHEN regexp_full_match(published_at, '\d{8}T\d{6}Z') THEN regexp_replace(published_at, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$', '\1-\2-\3T\4:\5:\6Z')
        END AS TIMESTAMPTZ)) AS published_at
    FROM merged
)
SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, url, source_system) AS position, url, source_system, published_at FROM p
