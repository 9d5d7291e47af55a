-- Each delivered line with its list of unquoted fields; empty ones are null.
SELECT file_id, line_no, school_id, line_text,
       list_transform(
           string_split(
               CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:]
                    ELSE line_text END, ';'),
           lambda f: nullif(CASE WHEN f LIKE '"%"' THEN f[2:length(f) - 1] ELSE f END, '')
       ) AS fields
FROM student_lines
