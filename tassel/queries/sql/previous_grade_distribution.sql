-- Students per exact previous_grade.
SELECT CASE WHEN isfinite(previous_grade) THEN previous_grade END AS previous_grade,
       count(*) AS count
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
