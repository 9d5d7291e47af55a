-- Each complete request under each logistic model, with the day it was made.
SELECT request_id, model_name, request_day, probability, prediction
FROM {{score_with_coefficients}}
JOIN (SELECT DISTINCT request_id, requested_at::DATE AS request_day FROM score_requests)
    USING (request_id)
WHERE prediction IS NOT NULL
