, st AS (
    SELECT build, hgvs_id,
           count(DISTINCT condition) AS n_conditions,
           count(DISTINCT accession) AS n_accessions,
           count(DISTINCT label) AS n_labels,
           count(DISTINCT condition) FILTER (WHERE label = 'Pathogenic') AS n_patho_conditions,
           coalesce(list_sort(list(DISTINCT condition) FILTER (WHERE label = 'Pathogenic' AND condition IS NOT NULL)), [])
               AS patho_conditions
    FROM ev GROUP BY build, hgvs_id
), vp AS (
    SELECT build, hgvs_id, bool_or(lower(trim(clinical_significance)) = 'pathogenic') AS vpat
    FROM verdicts GROUP BY build, hgvs_id
)
SELECT st.build, st.hgvs_id, n_conditions, n_accessions, n_labels, n_patho_conditions,
       CASE WHEN n_conditions = 0 THEN NULL ELSE n_patho_conditions / n_conditions END AS patho_cond_ratio,
       patho_conditions,
       n_accessions > 1 AS multi_rcv, n_conditions > 1 AS multi_cond, n_labels > 1 AS multi_clinsig,
       n_patho_conditions > 0 AS patho_any,
       (n_patho_conditions = n_conditions) OR coalesce(vp.vpat, FALSE) AS patho_all
FROM st LEFT JOIN vp USING (build, hgvs_id)
