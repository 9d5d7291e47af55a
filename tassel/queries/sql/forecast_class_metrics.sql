-- Precision, recall and F1 per forecaster and class.
SELECT forecaster, outcome,
       count(*) FILTER (target = outcome) AS true_count,
       count(*) FILTER (predicted = outcome) AS predicted_count,
       count(*) FILTER (target = predicted) AS correct,
       coalesce(correct / nullif(predicted_count, 0), 0) AS class_precision,
       coalesce(correct / nullif(true_count, 0), 0) AS class_recall,
       2 * correct / (true_count + predicted_count) AS class_f1
FROM (SELECT *, unnest(list_distinct([target, predicted])) AS outcome
      FROM {{judged_forecasts}}
      WHERE predicted IS NOT NULL)
GROUP BY forecaster, outcome
