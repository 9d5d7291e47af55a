-- Each school's dropouts against the sum of its students' chances among their peers.
WITH used AS (
    SELECT school_id, age, scholarship, (target IS NOT DISTINCT FROM 'Dropout')::INTEGER AS dropout,
           try_cast(trunc(admission_grade) AS INTEGER) AS grade_bin
    FROM students
    WHERE school_id IS NOT NULL
), chances AS (
    SELECT *, avg(dropout) OVER (PARTITION BY age, scholarship, grade_bin) AS chance FROM used
)
SELECT school_id, count(*) AS total_count, sum(dropout)::BIGINT AS dropout_count,
       sum(chance) AS expected_dropouts, sqrt(sum(chance * (1 - chance))) AS expected_stddev,
       dropout_count / nullif(expected_dropouts, 0) AS dropout_ratio
FROM chances
GROUP BY school_id
