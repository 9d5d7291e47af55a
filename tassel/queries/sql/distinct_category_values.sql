-- The values of each categorical column in axis order.
SELECT name AS column_name, value::INTEGER::VARCHAR AS category,
       row_number() OVER (PARTITION BY name ORDER BY value NULLS FIRST)::INTEGER AS axis_position
FROM (SELECT DISTINCT name, value FROM {{student_cells}} JOIN {{category_names}} USING (name))
UNION ALL
SELECT 'target', target, row_number() OVER (ORDER BY target NULLS FIRST)::INTEGER
FROM (SELECT DISTINCT target FROM students)
