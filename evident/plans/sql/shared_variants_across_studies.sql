, x AS (
    SELECT build, hgvs_id, count(DISTINCT study_id) AS n_studies,
           count(DISTINCT study_id || '|' || CAST(line_no AS VARCHAR)) AS n_lines,
           list_sort(list(DISTINCT clinical_significance)) AS verdicts
    FROM annotated WHERE hgvs_id IS NOT NULL GROUP BY build, hgvs_id
)
SELECT * FROM x WHERE n_studies >= 2
