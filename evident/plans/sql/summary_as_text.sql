SELECT coalesce(study_id, '') AS study_id,
       CAST(line_no AS VARCHAR) AS line_no,
       regexp_replace(coalesce(hgvs_id, ''), '[\t\r\n]', ' ', 'g') AS hgvs_id,
       status,
       regexp_replace(coalesce(clinical_significance, ''), '[\t\r\n]', ' ', 'g') AS clinical_significance,
       coalesce(CAST(rule AS VARCHAR), '') AS rule,
       regexp_replace(coalesce(array_to_string(labels, ', '), ''), '[\t\r\n]', ' ', 'g') AS labels
FROM annotated
