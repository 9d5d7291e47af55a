-- True against predicted outcomes per forecaster.
SELECT forecaster, target, predicted, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY forecaster, target) AS share_of_target
FROM {{judged_forecasts}}
WHERE predicted IS NOT NULL
GROUP BY forecaster, target, predicted
