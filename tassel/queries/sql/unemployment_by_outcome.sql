-- Box-plot figures of unemployment_rate per outcome.
SELECT * FROM {{outcome_boxes}} WHERE measure = 'unemployment_rate'
