-- Dropout by gender, scholarship and marital status, with all subtotals.
SELECT grouping(gender) = 0 AS by_gender,
       grouping(scholarship) = 0 AS by_scholarship,
       grouping(marital_status) = 0 AS by_marital_status,
       gender, scholarship, marital_status,
       count(*) AS total_count,
       count(*) FILTER (target = 'Dropout') AS dropout_count,
       dropout_count * 100e0 / total_count AS dropout_rate
FROM students
GROUP BY CUBE (gender, scholarship, marital_status)
HAVING total_count > 0
