-- Every student's point in the grade scatter plot.
SELECT admission_grade, sem1_grade, target FROM students
