WITH labels AS (SELECT DISTINCT run_id, label FROM (SELECT run_id, actual_country AS label FROM prediction_log UNION ALL SELECT run_id, predicted_country FROM prediction_log)),
per AS (
    SELECT l.run_id, l.label,
        (SELECT count(*) FROM prediction_log p WHERE p.run_id = l.run_id AND p.actual_country = l.label AND p.predicted_country = l.label) AS tp,
        (SELECT count(*) FROM prediction_log p WHERE p.run_id = l.run_id AND p.predicted_country = l.label) AS prd,
        (SELECT count(*) FROM prediction_log p WHERE p.run_id = l.run_id AND p.actual_country = l.label) AS act
    FROM labels l
),
scored AS (
    SELECT run_id, label,
        CASE WHEN prd > 0 THEN tp / prd ELSE 0.0 END AS precision,
        CASE WHEN act > 0 THEN tp / act ELSE 0.0 END AS recall, act, tp
    FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score FROM scored),
runs AS (
    SELECT run_id, sum(act) AS rows, sum(tp) / sum(act) AS accuracy,
        avg(precision) AS mp, avg(recall) AS mr, avg(f1_score) AS mf,
        sum(precision * act) / sum(act) AS wp, sum(recall * act) / sum(act) AS wr, sum(f1_score * act) / sum(act) AS wf
    FROM f GROUP BY run_id
)
SELECT run_id, label, precision, recall, f1_score, CAST(act AS DOUBLE) AS support FROM f
UNION ALL SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, accuracy FROM runs
UNION ALL SELECT run_id, 'macro avg', mp, mr, mf, CAST(rows AS DOUBLE) FROM runs
UNION ALL SELECT run_id, 'weighted avg', wp, wr, wf, CAST(rows AS DOUBLE) FROM runs
