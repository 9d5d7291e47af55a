-- Each school's outcomes after all changes.
SELECT school_id,
       count(*) AS total_count,
       count(*) FILTER (target = 'Dropout') AS dropout,
       count(*) FILTER (target = 'Enrolled') AS enrolled,
       count(*) FILTER (target = 'Graduate') AS graduate,
       dropout * 100e0 / total_count AS dropout_rate
FROM {{students_upsert}}
GROUP BY school_id
