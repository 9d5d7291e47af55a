-- Each school's ten enrolled students with the lowest margins under each model.
SELECT model_name, school_id,
       row_number() OVER (PARTITION BY model_name, school_id ORDER BY margin, student_id)::INTEGER
           AS risk_rank,
       student_id, margin
FROM (SELECT *, w0 + w1 * admission_grade + w2 * age + w3 * sem1_grade + w4 * sem2_grade AS margin
      FROM students, {{logistic_weights}})
WHERE target = 'Enrolled' AND school_id IS NOT NULL
  AND isfinite(admission_grade) AND age IS NOT NULL
  AND isfinite(sem1_grade) AND isfinite(sem2_grade)
QUALIFY risk_rank <= 10
