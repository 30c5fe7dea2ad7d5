, r AS (SELECT DISTINCT study_id, hgvs_id, clinical_significance FROM annotated WHERE hgvs_id IS NOT NULL),
  s AS (SELECT study_id, count(DISTINCT hgvs_id) AS n FROM r GROUP BY study_id)
SELECT r.study_id, r.clinical_significance, count(*) AS n_variants, count(*) / any_value(s.n) AS share
FROM r JOIN s USING (study_id) GROUP BY r.study_id, r.clinical_significance
