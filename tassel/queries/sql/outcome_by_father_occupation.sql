-- The three outcomes per father_occupation.
SELECT father_occupation,
       count(*) FILTER (target = 'Dropout') AS dropout,
       count(*) FILTER (target = 'Enrolled') AS enrolled,
       count(*) FILTER (target = 'Graduate') AS graduate,
       dropout / nullif(dropout + enrolled + graduate, 0) * 100 AS dropout_rate
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
