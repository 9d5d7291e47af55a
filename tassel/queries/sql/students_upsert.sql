-- The register after all changes.
SELECT * FROM students ANTI JOIN student_changes USING (student_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, note, changed_at, received_at)
FROM (SELECT * FROM student_changes
      QUALIFY row_number() OVER (PARTITION BY student_id
                                 ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE op <> 'delete'
