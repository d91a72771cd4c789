-- uses: articles_base
, wk AS (
    SELECT CAST(date_trunc('week', CAST(published_at AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end, count(*) AS n
    FROM display WHERE published_at IS NOT NULL GROUP BY 1
), cal AS (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM wk
)
SELECT cal.week_end, coalesce(wk.n, 0) AS articles FROM cal LEFT JOIN wk USING (week_end)
