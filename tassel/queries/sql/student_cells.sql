-- One row per student and numeric attribute; the value is null unless it is finite.
SELECT student_id, school_id, target, name, CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT student_id, school_id, target,
             COLUMNS(* EXCLUDE (student_id, school_id, cohort_year, target))::DOUBLE
      FROM students)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (student_id, school_id, target))))
