-- Gaps, zeros, range, mean and spread of each numeric attribute.
SELECT name AS column_name, position,
       CASE WHEN name LIKE '%_grade' OR name LIKE '%_rate' OR name = 'gdp' THEN 'double'
            ELSE 'int' END AS data_type,
       count(value) AS present, count(student_id) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros, min(value) AS min, max(value) AS max,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM {{measure_names}} LEFT JOIN {{student_cells}} USING (name)
GROUP BY name, position
