-- Each forecaster's stated chances beside the share who graduated, per tenth.
SELECT forecaster,
       len(list_filter(range(1, 10), lambda step: step / 10e0 <= chance))::INTEGER AS band,
       count(*) AS pairs, avg(chance) AS mean_chance, avg(positive::INTEGER) AS graduate_share
FROM {{judged_chances}}
GROUP BY 1, 2
