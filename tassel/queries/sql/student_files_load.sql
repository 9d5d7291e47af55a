-- The typed records among the delivered lines.
SELECT try_cast(fields[1] AS BIGINT) AS student_id,
       try_cast(fields[2] AS INTEGER) AS marital_status,
       try_cast(fields[3] AS INTEGER) AS gender,
       doubles[4] AS previous_grade,
       doubles[5] AS admission_grade,
       try_cast(fields[6] AS INTEGER) AS age,
       try_cast(fields[7] AS INTEGER) AS scholarship,
       try_cast(fields[8] AS INTEGER) AS mother_qualification,
       try_cast(fields[9] AS INTEGER) AS father_qualification,
       try_cast(fields[10] AS INTEGER) AS mother_occupation,
       try_cast(fields[11] AS INTEGER) AS father_occupation,
       try_cast(fields[12] AS INTEGER) AS sem1_units,
       doubles[13] AS sem1_grade,
       doubles[14] AS sem2_grade,
       doubles[15] AS unemployment_rate,
       doubles[16] AS inflation_rate,
       doubles[17] AS gdp,
       fields[18] AS target
FROM (
    SELECT fields, list_transform(fields, lambda f: CASE
        WHEN isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS doubles
    FROM {{classified_lines}}
    WHERE kind = 'record'
)
