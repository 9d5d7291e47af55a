-- Each feature's distinct quintile edges, over an enclosing query's cells(name, value).
SELECT name, coalesce(list(DISTINCT value) FILTER (
           rank IN ((n + 4) // 5, (2 * n + 4) // 5, (3 * n + 4) // 5, (4 * n + 4) // 5)),
           []) AS edges
FROM {{feature_names}}
LEFT JOIN (SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) AS rank,
                  count(*) OVER (PARTITION BY name) AS n
           FROM cells
           WHERE value IS NOT NULL) USING (name)
GROUP BY name
