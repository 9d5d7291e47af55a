-- The correlation of every pair of measures in the register, with gaps as zero.
WITH cells AS (
    SELECT row_no, name, coalesce(CASE WHEN isfinite(value) THEN value END, 0) AS value
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (student_id, target))::DOUBLE
          FROM students)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
), measured AS (
    SELECT a.name AS feature1, b.name AS feature2, count(*) AS records,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY ALL
)
SELECT feature1, feature2, correlation
FROM {{measure_pairs}} LEFT JOIN measured USING (feature1, feature2)
