-- Each stated chance from 0 to 1, and whether the student graduated.
SELECT forecaster, graduate_chance AS chance, target = 'Graduate' AS positive
FROM {{judged_forecasts}}
WHERE graduate_chance BETWEEN 0 AND 1
