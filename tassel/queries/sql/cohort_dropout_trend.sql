-- Each school's dropout rate per cohort, beside the year before and all schools.
WITH cohorts AS (
    SELECT school_id, cohort_year, count(*) AS n, count(*) FILTER (target = 'Dropout') AS d,
           avg(unemployment_rate) FILTER (isfinite(unemployment_rate)) AS mean_unemployment
    FROM students
    WHERE cohort_year IS NOT NULL
    GROUP BY school_id, cohort_year
)
SELECT c.school_id, c.cohort_year, c.n AS total_count, c.d * 100e0 / c.n AS dropout_rate,
       p.d * 100e0 / p.n AS previous_rate,
       sum(c.d) OVER cohort * 100e0 / sum(c.n) OVER cohort AS cohort_rate, c.mean_unemployment
FROM cohorts c
LEFT JOIN cohorts p
    ON p.school_id IS NOT DISTINCT FROM c.school_id AND p.cohort_year = c.cohort_year::INTEGER - 1
WINDOW cohort AS (PARTITION BY c.cohort_year)
