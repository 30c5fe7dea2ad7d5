SELECT DISTINCT a.study_id, a.hgvs_id, a.clinical_significance, a.labels, s.patho_conditions,
       s.n_patho_conditions, s.patho_cond_ratio, s.patho_all
FROM annotated a JOIN stats s USING (build, hgvs_id)
WHERE s.patho_any AND a.hgvs_id IS NOT NULL
