, ranked AS (
    SELECT a.*, coalesce(CASE WHEN c = 'x' THEN 24 WHEN c = 'y' THEN 25 WHEN c = 'mt' THEN 26
                              WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS INTEGER) END, 30) AS chrom_rank
    FROM annotated a
    JOIN (SELECT study_id, line_no, regexp_replace(lower(trim(chrom)), '^chr', '') AS c FROM lines) l USING (study_id, line_no)
    WHERE a.hgvs_id IS NOT NULL
)
SELECT build, study_id, chrom_rank, clinical_significance,
       count(DISTINCT (coalesce(of_build, ''), hgvs_id)) AS n_variants, count(DISTINCT (of_study, line_no)) AS n_lines
FROM (SELECT *, build AS of_build, study_id AS of_study FROM ranked)
GROUP BY CUBE (build, study_id, chrom_rank, clinical_significance)
