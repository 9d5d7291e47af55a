-- The six descriptive reports of the delivered records, stacked.
WITH students AS MATERIALIZED {{student_files_load}}
SELECT 'previous_grade' AS report, previous_grade AS group_value, NULL::VARCHAR AS name1,
       NULL::VARCHAR AS name2, count::DOUBLE AS amount
FROM {{previous_grade_distribution}}
UNION ALL SELECT 'sem1_grade', sem1_grade, NULL, NULL, count FROM {{sem1_grade_distribution}}
UNION ALL SELECT 'gender', gender, target, NULL, count FROM {{outcome_by_gender}}
UNION ALL
SELECT 'marital_status', marital_status, target, NULL, count FROM {{outcome_by_marital_status}}
UNION ALL SELECT 'correlation', NULL, feature1, feature2, correlation FROM {{feature_correlations}}
UNION ALL SELECT 'admission_vs_sem1', admission_grade, target, NULL, sem1_grade FROM students
