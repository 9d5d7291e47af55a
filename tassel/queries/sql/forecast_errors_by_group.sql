-- Each forecaster's errors by gender, scholarship and marital status.
SELECT forecaster, attribute, code, count(*) AS pairs,
       avg((predicted = target)::INTEGER) AS accuracy,
       avg((predicted <> 'Dropout')::INTEGER) FILTER (target = 'Dropout') AS missed_dropout_share,
       avg((predicted = 'Dropout')::INTEGER) FILTER (target <> 'Dropout') AS false_alarm_share
FROM {{judged_forecasts}}
UNPIVOT INCLUDE NULLS (code FOR attribute IN (gender, scholarship, marital_status))
WHERE predicted IS NOT NULL
GROUP BY forecaster, attribute, code
