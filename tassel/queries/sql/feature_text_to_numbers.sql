-- The four features of each full-width data line, read leniently.
WITH texts AS (
    SELECT file_id, line_no, [fields[5], fields[6], fields[13], fields[14]] AS texts
    FROM {{line_fields}}
    WHERE line_no <> 1 AND len(fields) = 18
), numbers AS (
    SELECT *, list_transform(texts, lambda t: CASE
        WHEN regexp_full_match(t, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers
    FROM texts
)
SELECT file_id, line_no, numbers[1] AS admission_grade, numbers[2] AS age,
       numbers[3] AS sem1_grade, numbers[4] AS sem2_grade,
       (list_count(texts) - list_count(numbers))::INTEGER AS unreadable
FROM numbers
