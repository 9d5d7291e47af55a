-- Shapley values of each request's features, averaged over all orders of adding them.
WITH RECURSIVE features(name, bit) AS (
    VALUES ('admission_grade', 1), ('age', 2), ('sem1_grade', 4), ('sem2_grade', 8)
), typical AS (
    SELECT name, quantile_disc(value, 0.5) AS typical
    FROM (SELECT admission_grade, age::DOUBLE AS age, sem1_grade, sem2_grade FROM students)
    UNPIVOT (value FOR name IN (admission_grade, age, sem1_grade, sem2_grade))
    WHERE isfinite(value)
    GROUP BY name
), cells AS (
    SELECT * FROM {{request_cells}} JOIN features USING (name) LEFT JOIN typical USING (name)
    WHERE complete
), walks AS (
    -- A walk holds for the subsets that have all features in "own" and none in "usual".
    SELECT request_id, model_name, tree_no, 1::BIGINT AS node_no, 0 AS own, 0 AS usual
    FROM (SELECT DISTINCT request_id FROM cells), model_nodes
    WHERE node_no = 1
    UNION ALL
    SELECT walks.request_id, model_name, tree_no,
           2 * node_no + (if(as_own, value, typical) > threshold)::BIGINT,
           own | if(as_own AND (value > threshold) <> (typical > threshold), bit, 0),
           usual | if(as_own, 0, bit)
    FROM walks
    JOIN model_nodes USING (model_name, tree_no, node_no)
    JOIN cells ON cells.request_id = walks.request_id AND name = feature
    CROSS JOIN (VALUES (true), (false)) AS ways(as_own)
    WHERE isfinite(threshold) AND (as_own OR (value > threshold) <> (typical > threshold))
), scores AS (
    SELECT request_id, model_name, subset, avg(leaf_value) AS score
    FROM walks JOIN model_nodes USING (model_name, tree_no, node_no), range(16) AS subsets(subset)
    WHERE feature IS NULL AND isfinite(leaf_value) AND subset & own = own AND subset & usual = 0
    GROUP BY ALL
), complete AS (
    SELECT request_id, model_name, list(score ORDER BY subset) AS v
    FROM scores
    GROUP BY ALL
    HAVING count(*) = 16 AND (SELECT count(*) FROM typical) = 4
), steps AS (
    SELECT unnest([a.bit, b.bit, c.bit, d.bit]) AS added,
           unnest([0, a.bit, a.bit + b.bit, 15 - d.bit]) AS earlier
    FROM features a, features b, features c, features d
    WHERE a.bit | b.bit | c.bit | d.bit = 15
), effects AS (
    SELECT request_id, model_name, v[1] AS baseline, v[16] AS probability, added,
           avg(v[earlier + added + 1] - v[earlier + 1]) AS mean
    FROM complete, steps
    GROUP BY ALL
)
SELECT request_id, model_name, baseline, probability,
       max(effect) FILTER (added = 1) AS admission_grade_effect,
       max(effect) FILTER (added = 2) AS age_effect,
       max(effect) FILTER (added = 4) AS sem1_grade_effect,
       max(effect) FILTER (added = 8) AS sem2_grade_effect
FROM (SELECT DISTINCT request_id FROM cells)
CROSS JOIN (SELECT DISTINCT model_name FROM model_nodes)
LEFT JOIN (SELECT *, if(abs(mean) < 1e-9, 0, mean) AS effect FROM effects)
    USING (request_id, model_name)
GROUP BY request_id, model_name, baseline, probability
