-- Box-plot figures of inflation_rate per outcome.
SELECT * FROM {{outcome_boxes}} WHERE measure = 'inflation_rate'
