SELECT build, hgvs_id, clinical_significance, rule FROM verdicts
