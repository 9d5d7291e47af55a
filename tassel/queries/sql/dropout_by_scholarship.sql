-- The dropout rate among settled students per scholarship flag.
SELECT scholarship,
       CASE WHEN scholarship <> 0 THEN 'Scholarship' ELSE 'No scholarship' END AS scholarship_label,
       count(*) FILTER (target = 'Dropout') AS dropout,
       count(*) FILTER (target = 'Enrolled') AS enrolled,
       count(*) FILTER (target = 'Graduate') AS graduate,
       dropout + graduate AS resolved_count,
       dropout * 100e0 / nullif(resolved_count, 0) AS dropout_rate
FROM students
GROUP BY scholarship
