SELECT build, review_status, count(DISTINCT hgvs_id || '|' || accession) AS n_submissions,
       count(DISTINCT hgvs_id) AS n_variants
FROM ev GROUP BY build, review_status
