-- The mean first-semester grade per number of units.
SELECT sem1_units, avg(sem1_grade) FILTER (isfinite(sem1_grade)) AS average_grade
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
