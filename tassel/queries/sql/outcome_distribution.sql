-- Students per outcome, with their percentage.
SELECT target, count(*) AS count, count(*) * 100e0 / sum(count(*)) OVER () AS percentage
FROM students
GROUP BY target
