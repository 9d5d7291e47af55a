-- One row per distinct request and feature; the value is null unless it is finite.
SELECT *, count(value) OVER (PARTITION BY request_id) = 4 AS complete
FROM (SELECT request_id, name, CASE WHEN isfinite(value) THEN value END AS value
      FROM (SELECT DISTINCT request_id, admission_grade, age::DOUBLE AS age, sem1_grade, sem2_grade
            FROM score_requests)
      UNPIVOT INCLUDE NULLS (value FOR name IN (admission_grade, age, sem1_grade, sem2_grade)))
