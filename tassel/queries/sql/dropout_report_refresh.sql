-- Dropout per whole point of admission grade, before and after all changes.
SELECT try_cast(trunc(admission_grade) AS INTEGER) AS grade_bin,
       count(*) FILTER (NOT changed) AS total_before,
       count(*) FILTER (NOT changed AND target = 'Dropout') AS dropout_before,
       count(*) FILTER (changed) AS total_count,
       count(*) FILTER (changed AND target = 'Dropout') AS dropout_count,
       dropout_count * 100e0 / nullif(total_count, 0) AS dropout_rate
FROM (SELECT admission_grade, target, false AS changed FROM students
      UNION ALL
      SELECT admission_grade, target, true FROM {{students_upsert}})
GROUP BY 1
