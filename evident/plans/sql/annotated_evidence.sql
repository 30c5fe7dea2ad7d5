, found AS (
    SELECT DISTINCT l.build, l.hgvs_id FROM lines l
    WHERE l.hgvs_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM annotation_records r WHERE r.build = l.build AND r.hgvs_id = l.hgvs_id)
), dupf AS (
    SELECT DISTINCT build, hgvs_id, TRUE AS dflag FROM (
        SELECT build, hgvs_id, condition, count(DISTINCT accession) AS n FROM ev
        WHERE accession IS NOT NULL AND condition IS NOT NULL GROUP BY build, hgvs_id, condition
    ) WHERE n >= 2
), conff AS (
    SELECT DISTINCT build, hgvs_id, TRUE AS cflag FROM (
        SELECT build, hgvs_id, condition, count(DISTINCT label) AS n FROM ev
        WHERE condition IS NOT NULL AND label IS NOT NULL GROUP BY build, hgvs_id, condition
    ) WHERE n >= 2
)
SELECT e.build, e.hgvs_id, e.accession, e.condition, e.label, e.review_status,
       coalesce(v.clinical_significance, 'UNREPORTED') AS clinical_significance, v.rule,
       s.patho_any, s.multi_rcv, coalesce(d.dflag, FALSE) AS dup_condition_flag,
       coalesce(c.cflag, FALSE) AS conflict_flag
FROM ev e
JOIN found f USING (build, hgvs_id)
LEFT JOIN verdicts v USING (build, hgvs_id)
LEFT JOIN stats s USING (build, hgvs_id)
LEFT JOIN dupf d USING (build, hgvs_id)
LEFT JOIN conff c USING (build, hgvs_id)
