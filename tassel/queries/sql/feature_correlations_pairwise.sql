-- The correlation of every pair of measures per outcome, skipping gaps.
WITH cells AS (SELECT * FROM {{student_cells}} WHERE target IN ('Dropout', 'Enrolled', 'Graduate')),
pairs AS (
    SELECT a.target, a.name AS feature1, b.name AS feature2,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
           CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells a JOIN cells b USING (student_id)
)
SELECT target, feature1, feature2, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs JOIN {{measure_pairs}} USING (feature1, feature2)
GROUP BY target, feature1, feature2
