WITH labels AS (SELECT DISTINCT run_id, label FROM (SELECT run_id, actual_country AS label FROM prediction_log UNION ALL SELECT run_id, predicted_country FROM prediction_log)),
counts AS (SELECT run_id, actual_country AS actual, predicted_country AS predicted, count(*) AS n FROM prediction_log GROUP BY ALL)
SELECT a.run_id, a.label AS actual, p.label AS predicted, coalesce(c.n, 0) AS n
FROM labels a JOIN labels p ON a.run_id = p.run_id
LEFT JOIN counts c ON c.run_id = a.run_id AND c.actual = a.label AND c.predicted = p.label
