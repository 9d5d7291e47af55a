-- The malformed lines, each with its first fault.
SELECT file_id, line_no::BIGINT AS line_no, school_id, line_text,
       CASE WHEN kind = 'wrong_width' THEN 'expected 18 fields, found ' || len(fields)
            WHEN NOT valid[1] THEN 'student_id is not a valid bigint'
            WHEN name IS NULL THEN 'student_id is missing'
            WHEN name LIKE '%_grade' OR name LIKE '%_rate' OR name = 'gdp'
                THEN name || ' is not a valid double'
            ELSE name || ' is not a valid int' END AS reason
FROM {{classified_lines}}
LEFT JOIN {{measure_names}} ON position = list_position(valid, false) - 1
WHERE kind IN ('wrong_width', 'bad_values')
