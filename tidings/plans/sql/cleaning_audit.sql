-- uses: articles_base
, steps AS (
    SELECT
        (SELECT count(*) FROM merged) AS rows_in,
        (SELECT count(*) FROM merged) - (SELECT count(*) FROM first_per_url) AS dropped_duplicate,
        (SELECT count(*) FROM first_per_url WHERE title IS NULL OR url IS NULL) AS dropped_missing,
        (SELECT count(*) FROM parsed WHERE title IS NOT NULL AND url IS NOT NULL AND published_ts IS NULL) AS dropped_bad_date,
        (SELECT count(*) FROM clean) AS rows_out
)
SELECT * FROM steps
