-- All dropouts, numbered by admission grade and id.
SELECT student_id,
       row_number() OVER (ORDER BY admission_grade NULLS FIRST, student_id) AS position,
       school_id, admission_grade, age
FROM (SELECT student_id, school_id, age,
             CASE WHEN isfinite(admission_grade) THEN admission_grade END AS admission_grade
      FROM students
      WHERE target = 'Dropout')
