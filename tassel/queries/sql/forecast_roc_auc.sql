-- The area under the ROC curve, from the rank sum of the graduates, and the Brier score.
SELECT forecaster,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc,
       avg(pow(chance - positive::INTEGER, 2)) AS brier
FROM (SELECT *, rank() OVER (PARTITION BY forecaster ORDER BY chance)
                + (count(*) OVER (PARTITION BY forecaster, chance) - 1) / 2 AS mid_rank
      FROM {{judged_chances}})
GROUP BY forecaster
