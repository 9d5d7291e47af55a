-- The sixteen numeric attributes of a student, numbered in table order.
SELECT name, position::INTEGER AS position
FROM unnest([
    'marital_status', 'gender', 'previous_grade', 'admission_grade', 'age', 'scholarship',
    'mother_qualification', 'father_qualification', 'mother_occupation', 'father_occupation',
    'sem1_units', 'sem1_grade', 'sem2_grade', 'unemployment_rate', 'inflation_rate', 'gdp'
]) WITH ORDINALITY AS names(name, position)
