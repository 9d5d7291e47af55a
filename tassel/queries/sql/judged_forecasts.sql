-- Each distinct forecast beside its student, where the outcome is known.
SELECT * FROM (SELECT DISTINCT * FROM forecasts) JOIN students USING (student_id)
WHERE target IS NOT NULL
