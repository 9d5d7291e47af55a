-- Dropouts and other students per age.
SELECT age,
       count(*) AS total_count,
       count(*) FILTER (target = 'Dropout') AS dropout_count,
       dropout_count * 100e0 / total_count AS dropout_rate,
       total_count - dropout_count AS non_dropout_count
FROM students
GROUP BY 1
ORDER BY 1 NULLS FIRST
