-- Each complete request under each stored tree or forest.
WITH RECURSIVE cells AS (SELECT * FROM {{request_cells}} WHERE complete),
requests AS (SELECT DISTINCT request_id FROM cells),
walks AS (
    SELECT request_id, model_name, tree_no, node_no::BIGINT AS node_no
    FROM requests, model_nodes
    WHERE node_no = 1
    UNION ALL
    SELECT walks.request_id, model_name, tree_no, 2 * node_no + (value > threshold)::BIGINT
    FROM walks
    JOIN model_nodes USING (model_name, tree_no, node_no)
    JOIN cells ON cells.request_id = walks.request_id AND name = feature
    WHERE isfinite(threshold)
), votes AS (
    SELECT request_id, model_name, leaf_value
    FROM walks JOIN model_nodes USING (model_name, tree_no, node_no)
    WHERE feature IS NULL AND isfinite(leaf_value)
)
SELECT request_id, model_name, count(leaf_value)::INTEGER AS votes,
       avg(leaf_value) AS probability, (probability > 0.5)::DOUBLE AS prediction
FROM (SELECT * FROM requests, (SELECT DISTINCT model_name FROM model_nodes))
LEFT JOIN votes USING (request_id, model_name)
GROUP BY request_id, model_name
