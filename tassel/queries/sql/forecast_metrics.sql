-- Accuracy and weighted precision, recall and F1 per forecaster.
SELECT forecaster, sum(true_count)::BIGINT AS pairs, sum(correct) / pairs AS accuracy,
       sum(true_count * class_precision) / pairs AS weighted_precision,
       sum(true_count * class_recall) / pairs AS weighted_recall,
       sum(true_count * class_f1) / pairs AS weighted_f1
FROM {{forecast_class_metrics}}
GROUP BY forecaster
