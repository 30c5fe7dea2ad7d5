SELECT DISTINCT build, hgvs_id, accession, l.label
FROM subs s, LATERAL (
    SELECT unnest(CASE WHEN s.clinical_significance IS NULL THEN [NULL::VARCHAR]
                       ELSE string_split(s.clinical_significance, ', ') END) AS label) l
