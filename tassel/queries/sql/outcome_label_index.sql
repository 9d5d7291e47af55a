-- Each student's class number, by falling class size.
SELECT student_id, target, label
FROM students
JOIN (SELECT target, row_number() OVER (ORDER BY count(*) DESC, target) - 1e0 AS label
      FROM students
      WHERE target IS NOT NULL
      GROUP BY target) USING (target)
