, shown AS (
    SELECT DISTINCT a.study_id, a.hgvs_id, t.vd AS label
    FROM annotated a
    JOIN vtext t ON t.build = a.build AND t.hgvs_id = a.hgvs_id AND t.clinical_significance = a.clinical_significance
    WHERE a.hgvs_id IS NOT NULL
), c AS (
    SELECT study_id, label, count(*) AS n_variants FROM shown GROUP BY study_id, label
)
SELECT c.study_id, c.label, c.n_variants, coalesce(d1.sort_order, d2.sort_order) AS sort_order
FROM c LEFT JOIN dim d1 ON d1.lookup_key = c.label LEFT JOIN dim d2 ON d2.lookup_key = lower(c.label)
