-- Per forecaster and outcome: settled students with a standing forecast, and its lead.
WITH states AS (
    SELECT student_id, NULL AS changed_at, NULL AS change_id, target FROM students
    UNION
    SELECT student_id, changed_at, change_id, CASE WHEN op <> 'delete' THEN target END
    FROM student_changes
), moves AS (
    SELECT * FROM states
    QUALIFY target IN ('Dropout', 'Graduate') AND 'Enrolled' = lag(target) OVER (
        PARTITION BY student_id ORDER BY changed_at NULLS FIRST, change_id)
), settlements AS (
    SELECT student_id, changed_at, target AS outcome FROM moves
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at, change_id) = 1
), standing AS (
    SELECT *, (epoch_us(changed_at) - epoch_us(made_at)) / 86400e6 AS lead_days
    FROM forecasts JOIN settlements USING (student_id)
    WHERE made_at < changed_at AND predicted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, forecaster
                               ORDER BY made_at DESC, forecast_id DESC) = 1
)
SELECT forecaster, outcome,
       (SELECT count(*) FROM settlements WHERE outcome = standing.outcome) AS settled,
       count(*) AS covered, count(*) FILTER (predicted = outcome) AS foreseen,
       median(lead_days) FILTER (predicted = outcome) AS median_lead_days
FROM standing
GROUP BY forecaster, outcome
