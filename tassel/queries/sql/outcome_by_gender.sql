-- Students per gender and outcome.
SELECT gender, target, count(*) AS count
FROM students
GROUP BY gender, target
ORDER BY gender NULLS FIRST, target NULLS FIRST
