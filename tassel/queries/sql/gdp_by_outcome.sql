-- Box-plot figures of gdp per outcome.
SELECT * FROM {{outcome_boxes}} WHERE measure = 'gdp'
