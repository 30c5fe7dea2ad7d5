SELECT DISTINCT study_id, column_name,
       column_name IN ('dbSNP ID', 'Consequence', 'P-value', 'Odds ratio') AS present
FROM (SELECT study_id, unnest(pass_through) AS column_name FROM study_registry)
WHERE column_name IS NOT NULL
