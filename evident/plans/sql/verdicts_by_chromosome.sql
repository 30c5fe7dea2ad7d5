, ranked AS (
    SELECT DISTINCT l.build, l.hgvs_id,
           CAST(CASE WHEN regexp_matches(c, '^[0-9]+$') THEN CAST(c AS INTEGER)
                     WHEN c = 'x' THEN 24 WHEN c = 'y' THEN 25 WHEN c = 'mt' THEN 26
                     ELSE 30 END AS INTEGER) AS chrom_rank
    FROM (SELECT build, hgvs_id, regexp_replace(lower(trim(chrom)), '^chr', '') AS c
          FROM lines WHERE hgvs_id IS NOT NULL) l
)
SELECT r.build, r.chrom_rank, coalesce(p.clinical_significance, 'UNREPORTED') AS clinical_significance,
       count(DISTINCT r.hgvs_id) AS n_variants
FROM ranked r LEFT JOIN pervar p USING (build, hgvs_id)
GROUP BY ALL
