-- Each school's outcomes, dropout rates and grade figures.
SELECT school_id,
       count(*) AS total_count,
       count(*) * 100e0 / sum(count(*)) OVER () AS percentage,
       count(*) FILTER (target = 'Dropout') AS dropout,
       count(*) FILTER (target = 'Enrolled') AS enrolled,
       count(*) FILTER (target = 'Graduate') AS graduate,
       dropout * 100e0 / total_count AS dropout_rate,
       dropout * 100e0 / nullif(dropout + graduate, 0) AS resolved_dropout_rate,
       avg(sem1_grade) FILTER (isfinite(sem1_grade)) AS average_grade,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS grade_correlation
FROM (SELECT *, isfinite(admission_grade) AND isfinite(sem1_grade) AS paired,
             CASE WHEN paired THEN admission_grade END AS x,
             CASE WHEN paired THEN sem1_grade END AS y
      FROM students)
GROUP BY school_id
