SELECT e.build, e.hgvs_id, e.accession, e.condition, e.gene_symbol,
       replace(replace(replace(trim(e.label),
           'Conflicting interpretations of pathogenicity', 'Conflicting'),
           'Benign/Likely benign', 'Benign / Likely benign'),
           'Pathogenic/Likely pathogenic', 'Pathogenic / Likely pathogenic') AS label_display,
       d.verdict_display,
       e.hgvs_id || '_' || e.accession AS id_accession
FROM ev e
LEFT JOIN verdicts v USING (build, hgvs_id)
JOIN vdisp d ON d.build = e.build AND d.hgvs_id = e.hgvs_id
             AND d.clinical_significance = coalesce(v.clinical_significance, 'UNREPORTED')
