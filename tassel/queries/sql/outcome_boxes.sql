-- Exact box-plot figures of every numeric attribute per outcome.
SELECT target, name AS measure,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {{student_cells}}
GROUP BY target, name
