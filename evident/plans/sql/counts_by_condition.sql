, sv AS (
    SELECT DISTINCT study_id, build, hgvs_id FROM annotated WHERE hgvs_id IS NOT NULL
), g AS (
    SELECT DISTINCT build, hgvs_id, condition AS gene FROM ev WHERE condition IS NOT NULL
), n AS (
    SELECT sv.study_id, g.gene, t.verdict_display, count(DISTINCT sv.hgvs_id) AS n
    FROM sv JOIN g USING (build, hgvs_id) JOIN pervar pv USING (build, hgvs_id)
    JOIN vtext t ON t.build = pv.build AND t.hgvs_id = pv.hgvs_id AND t.clinical_significance = pv.clinical_significance
    GROUP BY sv.study_id, g.gene, t.verdict_display
), tot AS (
    SELECT study_id, gene, sum(n) AS total FROM n GROUP BY study_id, gene
), m AS (
    SELECT n.study_id, n.gene, coalesce(d1.label, d2.label) AS category,
           coalesce(d1.sort_order, d2.sort_order) AS sort_order, n.n
    FROM n LEFT JOIN dim d1 ON d1.lookup_key = n.verdict_display LEFT JOIN dim d2 ON d2.lookup_key = lower(n.verdict_display)
)
SELECT m.study_id, m.gene, m.category, m.sort_order, CAST(sum(m.n) AS BIGINT) AS n_variants, CAST(tot.total AS BIGINT) AS total
FROM m JOIN tot USING (study_id, gene)
WHERE m.category IS NOT NULL
GROUP BY m.study_id, m.gene, m.category, m.sort_order, tot.total
