SELECT DISTINCT a.study_id, a.hgvs_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM annotation_records r WHERE r.build = a.build AND r.hgvs_id = a.hgvs_id)
                THEN 'not found'
            WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.build = a.build AND e.hgvs_id = a.hgvs_id)
                THEN 'no evidence rows'
            ELSE 'no assertion' END AS reason
FROM annotated a WHERE a.clinical_significance = 'UNREPORTED' AND a.hgvs_id IS NOT NULL
