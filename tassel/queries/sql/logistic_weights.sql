-- One row per logistic model, with 0 for absent and non-finite coefficients.
SELECT model_name,
       coalesce(sum(weight) FILTER (term = 'intercept'), 0) AS w0,
       coalesce(sum(weight) FILTER (term = 'admission_grade'), 0) AS w1,
       coalesce(sum(weight) FILTER (term = 'age'), 0) AS w2,
       coalesce(sum(weight) FILTER (term = 'sem1_grade'), 0) AS w3,
       coalesce(sum(weight) FILTER (term = 'sem2_grade'), 0) AS w4
FROM (SELECT *, CASE WHEN isfinite(coefficient) THEN coefficient END AS weight FROM model_terms)
GROUP BY model_name
