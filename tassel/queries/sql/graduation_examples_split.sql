-- Labelled examples, each on its side of the keyed split.
SELECT student_id, admission_grade, age::DOUBLE AS age, sem1_grade, sem2_grade,
       CASE WHEN target = 'Graduate' THEN 1e0 ELSE 0e0 END AS label,
       CASE WHEN ('0x' || md5('1234:' || student_id)[1:8])::BIGINT % 10000 >= 8000 THEN 'test'
            ELSE 'train' END AS split
FROM students
WHERE isfinite(admission_grade) AND age IS NOT NULL
  AND isfinite(sem1_grade) AND isfinite(sem2_grade)
