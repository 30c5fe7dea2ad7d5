, l AS (
    SELECT coalesce(CAST(r.variant_id AS VARCHAR), l.build || ' ' || l.hgvs_id) AS variant, l.study_id, l.build, l.hgvs_id,
           CASE WHEN NOT isnan(p_value) THEN p_value END AS p, CASE WHEN NOT isnan(odds_ratio) THEN odds_ratio END AS o
    FROM lines l LEFT JOIN rec r ON r.build = l.build AND r.hgvs_id = l.hgvs_id
    WHERE l.hgvs_id IS NOT NULL
), d AS (
    SELECT l.variant, list_sort(list(DISTINCT a.clinical_significance)) AS verdicts
    FROM l JOIN annotated a USING (build, hgvs_id) GROUP BY l.variant
), b AS (
    SELECT variant, p, study_id FROM l WHERE p IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY variant ORDER BY p, study_id) = 1
)
SELECT l.variant, count(DISTINCT l.study_id), count(DISTINCT build), any_value(b.p), any_value(b.study_id),
       count(DISTINCT l.study_id) FILTER (WHERE o > 1), count(DISTINCT l.study_id) FILTER (WHERE o < 1), any_value(d.verdicts)
FROM l JOIN d USING (variant) LEFT JOIN b USING (variant) GROUP BY l.variant
