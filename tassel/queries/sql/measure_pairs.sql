-- Every unordered pair of numeric attributes, the earlier one first.
SELECT a.name AS feature1, b.name AS feature2
FROM {{measure_names}} a JOIN {{measure_names}} b ON a.position < b.position
