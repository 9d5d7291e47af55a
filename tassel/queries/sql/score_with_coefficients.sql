-- Each distinct request under each logistic model.
WITH margins AS (
    SELECT request_id, model_name,
           CASE WHEN isfinite(admission_grade) AND isfinite(sem1_grade) AND isfinite(sem2_grade)
                THEN w0 + w1 * admission_grade + w2 * age + w3 * sem1_grade + w4 * sem2_grade
           END AS margin
    FROM (SELECT DISTINCT * FROM score_requests), {{logistic_weights}}
)
SELECT request_id, model_name,
       CASE WHEN 1 / (1 + exp(-margin)) < 1e-300 THEN 0 ELSE 1 / (1 + exp(-margin)) END
           AS probability,
       (margin > 0)::DOUBLE AS prediction
FROM margins
