WITH r AS (SELECT DISTINCT ON (run_id, request_seq) * FROM feed_responses),
runs AS (SELECT run_id, bool_or(is_primary AND status = 200) AS primary_ok FROM r GROUP BY run_id)
SELECT r.run_id, r.request_seq, r.feed, r.fetched_at, r.body
FROM r JOIN runs USING (run_id)
WHERE CASE WHEN runs.primary_ok THEN r.is_primary AND r.status = 200 ELSE NOT r.is_primary AND r.status = 200 END
