-- Students per marital_status and outcome.
SELECT marital_status, target, count(*) AS count
FROM students
GROUP BY marital_status, target
ORDER BY marital_status NULLS FIRST, target NULLS FIRST
