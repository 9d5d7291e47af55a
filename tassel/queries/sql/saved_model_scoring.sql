-- Each complete request under naive Bayes on the quintiles of the training students.
WITH train AS (SELECT * FROM {{graduation_examples_split}} WHERE split = 'train'),
cells AS (
    SELECT label, name, value
    FROM train UNPIVOT (value FOR name IN (admission_grade, age, sem1_grade, sem2_grade))
), edges AS {{quintile_edges}},
priors AS (
    SELECT class, (SELECT count(*) FILTER (label = class) + 1 FROM train) AS prior
    FROM (VALUES (0), (1)) AS classes(class)
), sums AS (
    SELECT label AS class, name, sum(len(list_filter(edges, lambda edge: edge <= value))) AS total
    FROM cells JOIN edges USING (name)
    GROUP BY label, name
), weights AS (
    SELECT class, prior, name, edges,
           (coalesce(total, 0) + 1) / (sum(coalesce(total, 0)) OVER (PARTITION BY class) + 4)
               AS weight
    FROM (SELECT * FROM priors, edges) LEFT JOIN sums USING (class, name)
), scores AS (
    SELECT request_id, class,
           ln(prior) + sum(len(list_filter(edges, lambda edge: edge <= value)) * ln(weight))
               AS score
    FROM {{request_cells}} JOIN weights USING (name)
    WHERE complete
    GROUP BY request_id, class, prior
)
SELECT request_id, sum(exp(score) * class) / sum(exp(score)) AS probability,
       (probability > 0.5)::DOUBLE AS prediction
FROM scores
GROUP BY request_id
