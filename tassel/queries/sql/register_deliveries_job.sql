-- What each month's delivery does, by rebuilding the register before and after it.
WITH dated AS (
    SELECT *, date_trunc('month', received_at)::DATE AS month FROM student_changes
), states AS (
    SELECT student_id, DATE '-infinity' AS month, (TIMESTAMP '-infinity', 0::BIGINT) AS age,
           true AS present, target
    FROM students
    UNION ALL
    SELECT student_id, month, (changed_at, change_id), op <> 'delete', target FROM dated
), deliveries AS (
    SELECT month AS delivery_month, count(DISTINCT change_id) AS changes FROM dated GROUP BY month
), compared AS (
    SELECT delivery_month, changes, bool_or(month = delivery_month) AS named,
           arg_max(month, age) = delivery_month AS decides,
           coalesce(arg_max(present, age) FILTER (month < delivery_month), false) AS was,
           arg_max(present, age) AS remains,
           arg_max(present AND target IS NOT DISTINCT FROM 'Dropout', age) AS dropout
    FROM deliveries JOIN states ON month <= delivery_month
    GROUP BY delivery_month, changes, student_id
)
SELECT delivery_month, changes,
       count(*) FILTER (named AND NOT decides) AS stale,
       count(*) FILTER (decides AND NOT was AND remains) AS inserted,
       count(*) FILTER (decides AND was AND NOT remains) AS deleted,
       count(*) FILTER (decides AND was AND remains) AS updated,
       count(*) FILTER (decides AND NOT was AND NOT remains) AS ignored,
       count(*) FILTER (remains) AS total_count, count(*) FILTER (dropout) AS dropout_count
FROM compared
GROUP BY delivery_month, changes
