, shown AS (
    SELECT DISTINCT e.build, e.hgvs_id, e.gene_symbol AS gene, e.condition, d.verdict_display
    FROM ev e
    LEFT JOIN verdicts v USING (build, hgvs_id)
    JOIN vdisp d ON d.build = e.build AND d.hgvs_id = e.hgvs_id
                 AND d.clinical_significance = coalesce(v.clinical_significance, 'UNREPORTED')
    SEMI JOIN lines l ON l.build = e.build AND l.hgvs_id = e.hgvs_id
    WHERE e.gene_symbol IS NOT NULL AND e.condition IS NOT NULL
), totals AS (
    SELECT build, gene, condition, count(DISTINCT hgvs_id) AS total FROM shown GROUP BY build, gene, condition
)
SELECT s.build, s.gene, s.condition, coalesce(d1.label, d2.label) AS category,
       coalesce(d1.sort_order, d2.sort_order) AS sort_order, count(DISTINCT s.hgvs_id) AS n_variants, t.total
FROM shown s JOIN totals t USING (build, gene, condition)
LEFT JOIN dim d1 ON d1.lookup_key = s.verdict_display
LEFT JOIN dim d2 ON d2.lookup_key = lower(s.verdict_display)
WHERE coalesce(d1.label, d2.label) IS NOT NULL
GROUP BY ALL
