-- The 500 students per outcome with the smallest key digests, and their weights.
SELECT student_id, target, admission_grade, sem1_grade,
       count(*) OVER outcome / least(count(*) OVER outcome, 500) AS weight
FROM students
WHERE target IN ('Dropout', 'Enrolled', 'Graduate')
  AND isfinite(admission_grade) AND isfinite(sem1_grade)
WINDOW outcome AS (PARTITION BY target)
QUALIFY row_number() OVER (PARTITION BY target ORDER BY md5('1234:' || student_id), student_id)
        <= 500
