-- The four model features.
SELECT unnest(['admission_grade', 'age', 'sem1_grade', 'sem2_grade']) AS name
