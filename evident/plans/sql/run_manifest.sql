, st AS (
    SELECT build, hgvs_id, count(DISTINCT condition) FILTER (WHERE label = 'Pathogenic') > 0 AS patho_any
    FROM ev GROUP BY build, hgvs_id
), per_line AS (
    SELECT study_id, count(*) AS n_lines,
           count(*) FILTER (WHERE chrom IS NULL OR trim(chrom) = '' OR pos IS NULL
                                  OR ref IS NULL OR trim(ref) = '' OR alt IS NULL OR trim(alt) = '') AS n_invalid
    FROM lines GROUP BY study_id
), per_variant AS (
    SELECT v.study_id, count(*) AS n_variants,
           count(*) FILTER (WHERE st.hgvs_id IS NOT NULL) AS n_reported,
           count(*) FILTER (WHERE st.patho_any) AS n_pathogenic_any
    FROM (SELECT DISTINCT study_id, build, hgvs_id FROM lines WHERE hgvs_id IS NOT NULL) v
    LEFT JOIN st USING (build, hgvs_id)
    GROUP BY v.study_id
)
SELECT r.study_id, r.build,
       CAST(coalesce(pl.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(pl.n_invalid, 0) AS BIGINT) AS n_invalid,
       CAST(coalesce(pv.n_variants, 0) AS BIGINT) AS n_variants,
       CAST(coalesce(pv.n_reported, 0) AS BIGINT) AS n_reported,
       CAST(coalesce(pv.n_pathogenic_any, 0) AS BIGINT) AS n_pathogenic_any
FROM study_registry r
LEFT JOIN per_line pl USING (study_id)
LEFT JOIN per_variant pv USING (study_id)
