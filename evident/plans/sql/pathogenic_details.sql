SELECT DISTINCT p.study_id, e.hgvs_id, e.accession, e.condition, e.label, e.review_status, e.last_evaluated
FROM (SELECT DISTINCT study_id, build, hgvs_id FROM annotated WHERE hgvs_id IS NOT NULL) p
JOIN stats s USING (build, hgvs_id)
JOIN ev e USING (build, hgvs_id)
WHERE s.patho_any
