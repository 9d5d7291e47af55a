-- The dropout rate per whole point of admission grade.
SELECT try_cast(trunc(admission_grade) AS INTEGER) AS grade_bin,
       count(*) AS total_count,
       count(*) FILTER (target = 'Dropout') AS dropout_count,
       dropout_count * 100e0 / total_count AS dropout_rate,
       100 - dropout_rate AS non_dropout_rate
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
