-- The name and narrowest type of each file's eighteen columns.
WITH cells AS (
    SELECT file_id, position::INTEGER AS position,
           CASE WHEN line_no = 1 THEN fields[position] END AS name,
           CASE WHEN line_no <> 1 AND len(fields) = 18 THEN fields[position] END AS value
    FROM {{line_fields}}, range(1, 19) AS positions(position)
), checked AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS whole,
           regexp_full_match(value, 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AS number
    FROM cells
)
SELECT file_id, position, max(name) AS column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(value AS INTEGER)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(value AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(value) FILTER (number) THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM checked
GROUP BY file_id, position
