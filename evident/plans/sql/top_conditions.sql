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
), mapped AS (
    SELECT DISTINCT n.study_id, n.gene
    FROM n LEFT JOIN dim d1 ON d1.lookup_key = n.verdict_display LEFT JOIN dim d2 ON d2.lookup_key = lower(n.verdict_display)
    WHERE coalesce(d1.label, d2.label) IS NOT NULL
)
SELECT study_id, gene AS condition, CAST(total AS BIGINT) AS total, CAST(position AS INTEGER) AS position FROM (
    SELECT t.study_id, t.gene, t.total,
           row_number() OVER (PARTITION BY t.study_id ORDER BY t.total DESC, t.gene) AS position
    FROM tot t JOIN mapped USING (study_id, gene) WHERE t.gene NOT IN ('not provided', 'not specified')
) WHERE position <= 25
