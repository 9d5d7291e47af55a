-- The headline figures of the thirteen charts of the delivered records.
WITH records AS MATERIALIZED {{student_files_load}},
rated AS (
    SELECT unnest([2, 4, 5, 6, 7, 8, 9]) AS chart,
           unnest([try_cast(trunc(admission_grade) AS INTEGER), scholarship, age,
                   mother_qualification, father_qualification, mother_occupation,
                   father_occupation]) AS code,
           target
    FROM records
), boxed AS (
    SELECT unnest([3, 3, 11, 12, 13]) AS chart,
           unnest(['sem1_grade', 'sem2_grade', 'unemployment_rate', 'inflation_rate', 'gdp'])
               AS measure,
           unnest([sem1_grade, sem2_grade, unemployment_rate, inflation_rate, gdp]) AS value,
           target
    FROM records
)
SELECT 1 AS chart, 'percentage' AS measure, target AS category, count(*) AS students,
       count(*) * 100e0 / sum(count(*)) OVER () AS headline
FROM records GROUP BY target
UNION ALL
SELECT chart, 'dropout_rate', code::VARCHAR, count(*),
       count(*) FILTER (target = 'Dropout') * 100e0 / nullif(count(*) FILTER (
           CASE WHEN chart = 4 THEN target IN ('Dropout', 'Graduate')
                WHEN chart IN (8, 9) THEN target IN ('Dropout', 'Enrolled', 'Graduate')
                ELSE true END), 0)
FROM rated GROUP BY chart, code
UNION ALL
SELECT 10, 'average_grade', sem1_units::VARCHAR, count(*), avg(sem1_grade)
FROM records GROUP BY sem1_units
UNION ALL
SELECT chart, measure, target, count(*), quantile_cont(value, 0.5)
FROM boxed GROUP BY chart, measure, target
