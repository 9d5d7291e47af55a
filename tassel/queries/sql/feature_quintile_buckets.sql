-- Each student's quintile of every feature.
WITH cells AS {{student_cells}},
placed AS (
    SELECT student_id, name, CASE WHEN value IS NOT NULL THEN
               len(list_filter(edges, lambda edge: edge <= value))::INTEGER END AS bucket
    FROM cells JOIN {{quintile_edges}} USING (name)
)
SELECT student_id,
       max(bucket) FILTER (name = 'admission_grade') AS admission_grade_bucket,
       max(bucket) FILTER (name = 'age') AS age_bucket,
       max(bucket) FILTER (name = 'sem1_grade') AS sem1_grade_bucket,
       max(bucket) FILTER (name = 'sem2_grade') AS sem2_grade_bucket
FROM placed
GROUP BY student_id
