SELECT a.study_id, a.line_no, a.hgvs_id, a.status, a.clinical_significance, a.rule, a.labels,
       CASE WHEN list_contains(coalesce(r.pass_through, []), 'dbSNP ID') THEN l.dbsnp_id END AS dbsnp_id,
       CASE WHEN list_contains(coalesce(r.pass_through, []), 'Consequence') THEN l.consequence END AS consequence,
       CASE WHEN list_contains(coalesce(r.pass_through, []), 'P-value') THEN l.p_value END AS p_value,
       CASE WHEN list_contains(coalesce(r.pass_through, []), 'Odds ratio') THEN l.odds_ratio END AS odds_ratio
FROM annotated a
JOIN lines l USING (study_id, line_no)
JOIN study_registry r USING (study_id)
