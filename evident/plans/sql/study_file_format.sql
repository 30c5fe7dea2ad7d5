SELECT study_id, CASE WHEN suffix(file_name, '.csv') THEN ',' ELSE chr(9) END AS delimiter
FROM study_registry
