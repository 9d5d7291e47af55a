-- Box-plot figures of both semester grades per outcome.
SELECT * FROM {{outcome_boxes}} WHERE measure IN ('sem1_grade', 'sem2_grade')
