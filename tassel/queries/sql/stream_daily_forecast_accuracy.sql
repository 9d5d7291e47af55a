-- Accuracy and weighted F1 per forecaster and day.
WITH classes AS (
    SELECT forecaster, made_at::DATE AS forecast_day, outcome,
           count(*) FILTER (target = outcome) AS n,
           count(*) FILTER (predicted = outcome) AS q,
           count(*) FILTER (target = predicted) AS t
    FROM (SELECT *, unnest(list_distinct([target, predicted])) AS outcome
          FROM {{judged_forecasts}}
          WHERE predicted IS NOT NULL AND made_at IS NOT NULL)
    GROUP BY 1, 2, 3
)
SELECT forecaster, forecast_day, sum(n)::BIGINT AS pairs, sum(t) / pairs AS accuracy,
       sum(n * 2 * t / (n + q)) / pairs AS weighted_f1
FROM classes
GROUP BY forecaster, forecast_day
