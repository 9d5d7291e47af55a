-- The population stability index of each feature over the register's quintiles.
WITH cells AS {{student_cells}},
edges AS {{quintile_edges}},
placed AS (
    SELECT name, side, len(list_filter(edges, lambda edge: edge <= value)) AS bucket
    FROM (SELECT name, value, 'student' AS side FROM cells
          UNION ALL
          SELECT name, value, 'request' FROM {{request_cells}})
    JOIN edges USING (name)
    WHERE value IS NOT NULL
), shares AS (
    SELECT name, count(*) FILTER (side = 'student') AS s_count,
           count(*) FILTER (side = 'request') AS r_count,
           (s_count + 1) / sum(s_count + 1) OVER (PARTITION BY name) AS s,
           (r_count + 1) / sum(r_count + 1) OVER (PARTITION BY name) AS r
    FROM (SELECT name, unnest(range(len(edges) + 1)) AS bucket FROM edges)
    LEFT JOIN placed USING (name, bucket)
    GROUP BY name, bucket
)
SELECT name AS feature, count(*)::INTEGER AS buckets, sum(s_count)::BIGINT AS student_values,
       sum(r_count)::BIGINT AS request_values, sum((r - s) * ln(r / s)) AS stability_index
FROM shares
GROUP BY name
