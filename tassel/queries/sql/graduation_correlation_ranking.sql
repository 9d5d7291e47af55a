-- The numeric attributes by their correlation with graduating.
WITH cells AS (
    SELECT name, value, CASE WHEN target = 'Graduate' THEN 1 ELSE 0 END AS label
    FROM {{student_cells}}
    WHERE value IS NOT NULL
), measured AS (
    SELECT name AS feature, position, count(value) AS students,
           CASE WHEN min(value) < max(value) AND min(label) < max(label)
                THEN corr(value, label) END AS correlation,
           avg(value) FILTER (label = 1) AS graduate_mean,
           avg(value) FILTER (label = 0) AS other_mean
    FROM {{measure_names}} LEFT JOIN cells USING (name)
    GROUP BY name, position
)
SELECT * EXCLUDE position,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, position)::INTEGER
           AS strength_rank
FROM measured
