-- The twenty students with the smallest ids.
SELECT * FROM students ORDER BY student_id LIMIT 20
