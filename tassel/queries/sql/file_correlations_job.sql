-- The correlation of every two numeric columns within each file.
WITH lines AS (SELECT * FROM {{line_fields}}),
cells AS (
    SELECT file_id, data.line_no, generate_subscripts(data.fields, 1)::INTEGER AS position,
           unnest(header.fields) AS name, unnest(data.fields) AS field
    FROM lines data JOIN lines header USING (file_id)
    WHERE header.line_no = 1 AND data.line_no <> 1 AND data.line_text <> ''
      AND len(data.fields) = len(header.fields)
), kept AS (
    SELECT file_id, position
    FROM (SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS whole FROM cells WHERE field <> '')
    GROUP BY file_id, position
    HAVING bool_and(
               regexp_full_match(field, 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
       AND (bool_and(whole AND try_cast(field AS INTEGER) IS NOT NULL)
            OR NOT bool_and(whole AND try_cast(field AS BIGINT) IS NOT NULL))
), numbers AS (
    SELECT *, if(isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), 0) AS value
    FROM cells JOIN kept USING (file_id, position)
)
SELECT file_id, a.position AS position1, b.position AS position2,
       a.name AS feature1, b.name AS feature2, count(*) AS row_count,
       CASE WHEN min(a.value) = max(a.value) OR min(b.value) = max(b.value) THEN NULL
            WHEN abs(corr(a.value, b.value)) < 1e-9 THEN 0
            ELSE corr(a.value, b.value) END AS correlation
FROM numbers a JOIN numbers b USING (file_id, line_no)
WHERE a.position < b.position
GROUP BY 1, 2, 3, 4, 5
