SELECT feed, CAST(timezone('UTC', started_at) AS DATE) AS date, count(*) AS runs, sum(responses) AS responses, sum(successful) AS successful,
    count(*) FILTER (WHERE used = 'fallback') AS fallback_runs, count(*) FILTER (WHERE used = 'none') AS failed_runs, sum(articles) AS articles
FROM (
WITH r AS (SELECT DISTINCT ON (run_id, request_seq) * FROM feed_responses),
runs AS (SELECT run_id, bool_or(is_primary AND status = 200) AS primary_ok, bool_or(NOT is_primary AND status = 200) AS fallback_ok FROM r GROUP BY run_id)
SELECT r.run_id, any_value(r.feed) AS feed, min(r.fetched_at) AS started_at, count(*) AS responses, count(*) FILTER (WHERE r.status = 200) AS successful,
    CASE WHEN any_value(runs.primary_ok) THEN 'primary' WHEN any_value(runs.fallback_ok) THEN 'fallback' ELSE 'none' END AS used,
    coalesce(sum(CASE WHEN (CASE WHEN runs.primary_ok THEN r.is_primary AND r.status = 200 ELSE NOT r.is_primary AND r.status = 200 END)
                       AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
                  THEN coalesce(json_array_length(r.body, CASE WHEN r.feed = 'newsapi' THEN '$.articles' ELSE '$.news' END), 0) ELSE 0 END), 0) AS articles
FROM r JOIN runs USING (run_id) GROUP BY r.run_id
) GROUP BY ALL
