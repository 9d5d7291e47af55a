-- Box-plot figures of three grades per school and outcome.
SELECT school_id, target, name AS measure, count(*) AS value_count,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {{student_cells}}
WHERE target IN ('Dropout', 'Enrolled', 'Graduate')
  AND name IN ('admission_grade', 'sem1_grade', 'sem2_grade') AND value IS NOT NULL
GROUP BY school_id, target, name
