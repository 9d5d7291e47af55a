-- Outcomes per cell of a grid of whole grade points.
SELECT try_cast(trunc(admission_grade) AS INTEGER) AS admission_bin,
       try_cast(trunc(sem1_grade) AS INTEGER) AS sem1_bin,
       count(*) AS total_count,
       count(*) FILTER (target = 'Dropout') AS dropout,
       count(*) FILTER (target = 'Enrolled') AS enrolled,
       count(*) FILTER (target = 'Graduate') AS graduate,
       dropout * 100e0 / total_count AS dropout_rate
FROM students
WHERE admission_bin IS NOT NULL AND sem1_bin IS NOT NULL
GROUP BY 1, 2
