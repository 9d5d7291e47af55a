-- Chi-square and Cramér's V of each categorical column with the outcome.
WITH cells AS (
    SELECT name, value, target FROM {{student_cells}} JOIN {{category_names}} USING (name)
    WHERE value IS NOT NULL AND target IN ('Dropout', 'Enrolled', 'Graduate')
), grid AS (
    SELECT name, value, target, everyone, code_total * (outcome_total / everyone) AS expected,
           coalesce(found, 0) AS observed
    FROM (SELECT name, value, count(*) AS code_total FROM cells GROUP BY ALL)
    JOIN (SELECT name, target, count(*) AS outcome_total FROM cells GROUP BY ALL) USING (name)
    JOIN (SELECT name, count(*) AS everyone FROM cells GROUP BY ALL) USING (name)
    LEFT JOIN (SELECT *, count(*) AS found FROM cells GROUP BY ALL) USING (name, value, target)
)
SELECT name AS factor, coalesce(max(everyone), 0) AS students,
       count(DISTINCT value) AS codes, count(DISTINCT target) AS outcomes,
       CASE WHEN least(codes, outcomes) > 1
            THEN sum(pow(observed - expected, 2) / expected) END AS chi_square,
       sqrt(chi_square / (max(everyone) * (least(codes, outcomes) - 1))) AS cramers_v
FROM {{category_names}} LEFT JOIN grid USING (name)
GROUP BY name
