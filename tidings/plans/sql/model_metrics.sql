SELECT run_id, avg(CASE WHEN actual_country = predicted_country THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS test_size,
    list_sort(list_distinct(list(actual_country) || list(predicted_country))) AS classes
FROM prediction_log GROUP BY run_id
