-- Delivered records per outcome, with their percentage.
WITH students AS {{student_files_load}}
SELECT * FROM {{outcome_distribution}}
