-- Changes and students per kind of change and outcome before and after.
WITH states AS (
    SELECT student_id, NULL AS changed_at, NULL AS change_id, true AS present, target FROM students
    UNION
    SELECT student_id, changed_at, change_id, op <> 'delete',
           CASE WHEN op <> 'delete' THEN target END
    FROM student_changes
), steps AS (
    SELECT *, coalesce(lag(present) OVER history, false) AS was_present,
           lag(target) OVER history AS from_target
    FROM states
    WINDOW history AS (PARTITION BY student_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT CASE WHEN present AND NOT was_present THEN 'added'
            WHEN was_present AND NOT present THEN 'removed'
            WHEN NOT present THEN 'ignored'
            WHEN from_target IS NOT DISTINCT FROM target THEN 'kept'
            ELSE 'moved' END AS kind,
       from_target, target AS to_target, count(*) AS changes, count(DISTINCT student_id) AS students
FROM steps
WHERE change_id IS NOT NULL
GROUP BY 1, 2, 3
