SELECT rule, clinical_significance, count(DISTINCT build || '|' || hgvs_id) AS n_variants
FROM verdicts GROUP BY rule, clinical_significance
