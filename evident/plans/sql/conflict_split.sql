SELECT DISTINCT v.build, v.hgvs_id,
       CASE WHEN coalesce(a.anyp, FALSE) THEN 'Conflicting - some pathogenic'
            ELSE 'Conflicting - none pathogenic' END AS display_verdict
FROM verdicts v LEFT JOIN anyp a USING (build, hgvs_id)
WHERE v.clinical_significance = 'Conflicting interpretations of pathogenicity'
