-- Students per exact sem1_grade.
SELECT CASE WHEN isfinite(sem1_grade) THEN sem1_grade END AS sem1_grade, count(*) AS count
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
