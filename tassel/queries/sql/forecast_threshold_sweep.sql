-- Each forecaster's confusion counts and metrics at every whole-percent threshold.
SELECT forecaster, threshold_pct,
       count(*) FILTER (yes AND positive) AS tp,
       count(*) FILTER (yes AND NOT positive) AS fp,
       count(*) FILTER (NOT yes AND positive) AS fn,
       count(*) FILTER (NOT yes AND NOT positive) AS tn,
       (tp + tn) / count(*) AS accuracy,
       ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / count(*) AS weighted_f1
FROM (SELECT *, step::INTEGER AS threshold_pct, chance > step / 100e0 AS yes
      FROM {{judged_chances}}, range(101) AS steps(step))
GROUP BY forecaster, threshold_pct
