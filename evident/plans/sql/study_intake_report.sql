, v AS (
    SELECT study_id, build, hgvs_id, count(*) AS n, list(DISTINCT lower(trim(dbsnp_id))) FILTER (WHERE lower(trim(dbsnp_id)) LIKE 'rs%') AS ids
    FROM lines WHERE hgvs_id IS NOT NULL GROUP BY study_id, build, hgvs_id
), f AS (
    SELECT v.*, c.hgvs_id IS NOT NULL AS own, lower(trim(json_extract_string(c.payload, '$.rsid'))) AS rsid,
           EXISTS (SELECT 1 FROM cur o WHERE o.hgvs_id = v.hgvs_id AND o.build <> v.build) AS other
    FROM v LEFT JOIN cur c ON c.build = v.build AND c.hgvs_id = v.hgvs_id
), s AS (
    SELECT study_id, sum(n) - count(*) AS n_repeated, count(*) AS n_variants, count(*) FILTER (WHERE own) AS n_found,
           count(*) FILTER (WHERE other) AS n_found_other,
           count(*) FILTER (WHERE own AND rsid IS NOT NULL AND len(list_filter(coalesce(ids, []), lambda x: x <> rsid)) > 0) AS n_rsid_conflicts
    FROM f GROUP BY study_id
)
SELECT r.study_id, r.build, (SELECT count(*) FROM variant_calls c WHERE c.study_id = r.study_id) AS n_rows,
       (SELECT count(*) FROM lines l WHERE l.study_id = r.study_id) AS n_lines,
       (SELECT count(*) FROM lines l WHERE l.study_id = r.study_id AND (coalesce(trim(chrom), '') = '' OR pos IS NULL OR coalesce(trim(ref), '') = '' OR coalesce(trim(alt), '') = '')) AS n_invalid,
       coalesce(n_repeated, 0), coalesce(n_variants, 0), coalesce(n_found, 0), coalesce(n_found_other, 0), coalesce(n_found_other > n_found, FALSE), coalesce(n_rsid_conflicts, 0)
FROM study_registry r LEFT JOIN s USING (study_id)
