-- Each code's dropout rate against the overall rate.
WITH overall AS (SELECT count(*) FILTER (target = 'Dropout') / count(*) AS p FROM students),
codes AS (
    SELECT name AS factor, value::INTEGER AS code, count(*) AS n,
           count(*) FILTER (target = 'Dropout') AS d
    FROM {{student_cells}}
    WHERE name IN {{category_names}} OR name IN ('age', 'sem1_units')
    GROUP BY name, value
)
SELECT factor, code, n AS total_count, d AS dropout_count, 100e0 * d / n AS dropout_rate,
       d / nullif(n * p, 0) AS lift, (d - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score
FROM codes, overall
