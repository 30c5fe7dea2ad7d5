-- Shared steps of the reference SQL (DuckDB), over the input tables
-- variant_calls, study_registry, annotation_records, significance_categories.
WITH
cur AS (
    SELECT hgvs_id, build, release_date, ingested_at, payload
    FROM annotation_records
    QUALIFY row_number() OVER (
        PARTITION BY hgvs_id, build
        ORDER BY release_date DESC, ingested_at DESC, payload DESC) = 1
),
rec AS (
    SELECT hgvs_id, build, payload,
           json_type(payload, '$.rcv') AS rcv_type,
           json_extract(payload, '$.rcv') AS rcv,
           CASE WHEN json_type(payload, '$.gene') = 'OBJECT'
                THEN json_extract_string(payload, '$.gene.symbol') END AS gene_symbol,
           json_extract_string(payload, '$.rsid') AS rsid,
           CAST(json_extract(payload, '$.variant_id') AS BIGINT) AS variant_id
    FROM cur
),
nested_sub AS (
    SELECT r.*, s.sub
    FROM rec r, LATERAL (SELECT unnest(json_extract(r.rcv, '$[*]')) AS sub) s
    WHERE r.rcv_type = 'ARRAY'
    UNION ALL
    SELECT r.*, r.rcv AS sub FROM rec r WHERE r.rcv_type = 'OBJECT'
),
subs AS (
    SELECT hgvs_id, build, gene_symbol, rsid, variant_id, FALSE AS is_flat,
           json_extract_string(sub, '$.accession') AS accession,
           json_extract_string(sub, '$.clinical_significance') AS clinical_significance,
           lower(trim(json_extract_string(sub, '$.review_status'))) AS review_status,
           json_extract_string(sub, '$.last_evaluated') AS last_evaluated,
           CAST(json_extract(sub, '$.number_submitters') AS BIGINT) AS number_submitters,
           json_extract(sub, '$.conditions') AS conditions,
           NULL::VARCHAR AS flat_name, NULL::JSON AS flat_synonyms, payload
    FROM nested_sub
    UNION ALL
    SELECT hgvs_id, build, gene_symbol, rsid, variant_id, TRUE,
           json_extract_string(payload, '$."rcv.accession"'),
           json_extract_string(payload, '$."rcv.clinical_significance"'),
           lower(trim(json_extract_string(payload, '$."rcv.review_status"'))),
           json_extract_string(payload, '$."rcv.last_evaluated"'),
           CAST(json_extract(payload, '$."rcv.number_submitters"') AS BIGINT),
           NULL::JSON,
           json_extract_string(payload, '$."rcv.conditions.name"'),
           json_extract(payload, '$."rcv.conditions.synonyms"'),
           payload
    FROM rec
    WHERE rcv_type IS NULL OR rcv_type = 'NULL'
      AND (json_extract(payload, '$."rcv.accession"') IS NOT NULL
           OR json_extract(payload, '$."rcv.clinical_significance"') IS NOT NULL
           OR json_extract(payload, '$."rcv.conditions.name"') IS NOT NULL)
),
conds AS (
    SELECT s.*, c.cond AS cond, json_extract_string(c.cond, '$.name') AS condition
    FROM subs s, LATERAL (SELECT unnest(json_extract(s.conditions, '$[*]')) AS cond) c
    WHERE NOT s.is_flat AND json_type(s.conditions) = 'ARRAY'
    UNION ALL
    SELECT s.*, s.conditions, json_extract_string(s.conditions, '$.name')
    FROM subs s WHERE NOT s.is_flat AND json_type(s.conditions) = 'OBJECT'
    UNION ALL
    SELECT s.*, NULL::JSON, s.flat_name FROM subs s WHERE s.is_flat
),
labelled AS (
    SELECT c.*, l.label
    FROM conds c, LATERAL (
        SELECT unnest(CASE WHEN c.clinical_significance IS NULL THEN [NULL::VARCHAR]
                           ELSE string_split(c.clinical_significance, ', ') END) AS label) l
),
ev AS (
    SELECT DISTINCT build, hgvs_id, accession, condition, label, review_status,
           last_evaluated, number_submitters, gene_symbol, rsid, variant_id
    FROM labelled
),
lines AS (
    SELECT v.study_id, v.line_no, r.build, v.chrom, v.pos, v.ref, v.alt,
           v.dbsnp_id, v.consequence, v.p_value, v.odds_ratio,
           CASE WHEN v.chrom IS NULL OR v.pos IS NULL OR v.ref IS NULL OR v.alt IS NULL THEN NULL
                ELSE (CASE WHEN contains(lower(trim(v.chrom)), 'chr') THEN trim(v.chrom)
                           ELSE 'chr' || upper(trim(v.chrom)) END)
                     || ':g.' || CAST(v.pos AS VARCHAR) || trim(v.ref) || '>' || trim(v.alt)
           END AS hgvs_id
    FROM (SELECT DISTINCT study_id, line_no, chrom, pos, ref, alt, dbsnp_id, consequence,
                          p_value, odds_ratio FROM variant_calls) v
    JOIN study_registry r USING (study_id)
),
asserted AS (
    SELECT * FROM ev WHERE review_status IS DISTINCT FROM 'no assertion provided'
),
vfeat AS (
    SELECT build, hgvs_id,
           count(DISTINCT accession) AS n_acc,
           coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []) AS labels,
           coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL AND label <> 'not provided')), []) AS labels_np,
           bool_or(review_status = 'reviewed by expert panel') AS has_expert,
           list(DISTINCT label) FILTER (WHERE review_status = 'reviewed by expert panel' AND label IS NOT NULL) AS expert_labels,
           bool_or(label IN ('Pathogenic', 'Likely pathogenic', 'Pathogenic/Likely pathogenic')) AS has_p,
           bool_or(label IN ('Benign', 'Likely benign', 'Benign/Likely benign')) AS has_b,
           bool_or(label IS NULL) AS q_null,
           bool_or(label IS NULL AND (review_status IS NULL OR NOT starts_with(review_status, 'no assertion'))) AS s1_null,
           list(DISTINCT lower(trim(label))) FILTER (WHERE label IS NOT NULL AND label <> 'not provided'
                 AND (review_status IS NULL OR NOT starts_with(review_status, 'no assertion'))) AS s1,
           list(DISTINCT lower(trim(label))) FILTER (WHERE label IS NOT NULL AND label <> 'not provided') AS s2
    FROM asserted GROUP BY build, hgvs_id
),
bedge AS (
    SELECT build, hgvs_id, bool_or(has_np AND n_acc = 1) AS edge
    FROM (SELECT build, hgvs_id, label, bool_or(condition = 'not provided') AS has_np,
                 count(DISTINCT accession) AS n_acc
          FROM asserted WHERE label IS NOT NULL GROUP BY build, hgvs_id, label)
    GROUP BY build, hgvs_id
),
pfam AS (
    SELECT build, hgvs_id,
           CASE WHEN NOT s1_null AND coalesce(s1, []) = ['likely pathogenic'] THEN 'Likely pathogenic'
                WHEN NOT s1_null AND list_contains(coalesce(s1, []), 'pathogenic')
                     AND len(list_filter(s1, lambda x: x NOT IN ('pathogenic', 'drug response', 'risk factor',
                                                              'affects', 'association', 'other'))) = 0
                     THEN 'Pathogenic'
                WHEN NOT q_null AND list_sort(coalesce(s2, [])) = ['likely pathogenic', 'pathogenic']
                     THEN 'Likely pathogenic'
                WHEN NOT q_null AND len(coalesce(s2, [])) > 0
                     AND len(list_filter(s2, lambda x: x NOT IN ('pathogenic', 'likely pathogenic',
                                                              'pathogenic/likely pathogenic', 'drug response'))) = 0
                     THEN 'Pathogenic/Likely pathogenic'
                ELSE 'Conflicting interpretations of pathogenicity' END AS verdict,
           CASE WHEN NOT s1_null AND coalesce(s1, []) = ['likely pathogenic'] THEN '5a'
                WHEN NOT s1_null AND list_contains(coalesce(s1, []), 'pathogenic')
                     AND len(list_filter(s1, lambda x: x NOT IN ('pathogenic', 'drug response', 'risk factor',
                                                              'affects', 'association', 'other'))) = 0
                     THEN '5a' ELSE '5b' END AS step
    FROM vfeat WHERE has_p
),
bfam AS (
    SELECT f.build, f.hgvs_id,
           CASE WHEN NOT f.q_null
                     AND len(list_filter(coalesce(f.labels_np, []),
                                         lambda x: x NOT IN ('Benign', 'Likely benign', 'Benign/Likely benign'))) = 0
                     AND NOT coalesce(e.edge, FALSE)
                THEN 'Benign/Likely benign'
                ELSE 'Conflicting interpretations of pathogenicity' END AS verdict,
           coalesce(e.edge, FALSE) AS edge
    FROM vfeat f LEFT JOIN bedge e USING (build, hgvs_id) WHERE f.has_b
),
vrule AS (
    SELECT f.*, CASE WHEN n_acc = 1 THEN 1
                     WHEN len(labels) = 1 THEN 2
                     WHEN len(labels_np) = 1 THEN 3
                     WHEN has_expert THEN 4
                     WHEN has_p THEN 5
                     WHEN has_b THEN 6
                     ELSE 7 END AS rule
    FROM vfeat f
),
verdicts AS (
    SELECT build, hgvs_id, unnest(CASE WHEN len(labels) = 0 THEN [NULL::VARCHAR] ELSE labels END)
           AS clinical_significance, rule
    FROM vrule WHERE rule = 1
    UNION ALL
    SELECT v.build, v.hgvs_id,
           CASE v.rule WHEN 2 THEN v.labels[1]
                       WHEN 3 THEN v.labels_np[1]
                       WHEN 4 THEN CASE WHEN len(coalesce(v.expert_labels, [])) = 1 THEN v.expert_labels[1]
                                        ELSE 'Conflicting interpretations of pathogenicity' END
                       WHEN 5 THEN p.verdict
                       WHEN 6 THEN b.verdict
                       ELSE 'Conflicting interpretations of pathogenicity' END,
           v.rule
    FROM vrule v
    LEFT JOIN pfam p USING (build, hgvs_id)
    LEFT JOIN bfam b USING (build, hgvs_id)
    WHERE v.rule > 1
),
labelsets AS (
    SELECT build, hgvs_id,
           coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []) AS labels
    FROM ev GROUP BY build, hgvs_id
),
pervar AS (
    SELECT l.build, l.hgvs_id, 'reported' AS status,
           coalesce(v.clinical_significance, 'UNREPORTED') AS clinical_significance,
           v.rule,
           CASE WHEN v.clinical_significance IS NULL THEN ['UNREPORTED'] ELSE l.labels END AS labels
    FROM labelsets l LEFT JOIN verdicts v USING (build, hgvs_id)
),
annotated AS (
    SELECT l.study_id, l.line_no, l.build, l.hgvs_id,
           coalesce(p.status, 'NOT in database') AS status,
           coalesce(p.clinical_significance, 'UNREPORTED') AS clinical_significance,
           p.rule,
           coalesce(p.labels, ['UNREPORTED']) AS labels
    FROM lines l LEFT JOIN pervar p ON l.build = p.build AND l.hgvs_id = p.hgvs_id
)
, dim_base AS (
    SELECT trim(label) AS label, CAST(trim(sort_order) AS INTEGER) AS sort_order, color_rgb,
           list_filter(list_transform(coalesce(string_split(alias, ','), []), lambda x: trim(x)), lambda x: x <> '') AS aliases
    FROM significance_categories
),
dim AS (
    SELECT lookup_key, label, sort_order, color_rgb FROM (
        SELECT label AS lookup_key, label, sort_order, color_rgb FROM dim_base
        UNION ALL SELECT lower(label), label, sort_order, color_rgb FROM dim_base
        UNION ALL SELECT a, label, sort_order, color_rgb FROM (SELECT unnest(aliases) AS a, * FROM dim_base)
        UNION ALL SELECT lower(a), label, sort_order, color_rgb FROM (SELECT unnest(aliases) AS a, * FROM dim_base)
    )
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY sort_order DESC) = 1
),
anyp AS (
    SELECT build, hgvs_id, bool_or(coalesce(contains(label, 'Pathogenic'), FALSE)) AS anyp
    FROM ev GROUP BY build, hgvs_id
),
stats AS (
    SELECT s.build, s.hgvs_id, s.n_conditions, s.n_accessions, s.n_labels, s.n_patho_conditions,
           CASE WHEN s.n_conditions = 0 THEN NULL ELSE s.n_patho_conditions / s.n_conditions END AS patho_cond_ratio,
           s.patho_conditions, s.n_accessions > 1 AS multi_rcv, s.n_patho_conditions > 0 AS patho_any,
           (s.n_patho_conditions = s.n_conditions) OR coalesce(vp.vpat, FALSE) AS patho_all
    FROM (
        SELECT build, hgvs_id,
               count(DISTINCT condition) AS n_conditions,
               count(DISTINCT accession) AS n_accessions,
               count(DISTINCT label) AS n_labels,
               count(DISTINCT condition) FILTER (WHERE label = 'Pathogenic') AS n_patho_conditions,
               coalesce(list_sort(list(DISTINCT condition) FILTER (WHERE label = 'Pathogenic' AND condition IS NOT NULL)), [])
                   AS patho_conditions
        FROM ev GROUP BY build, hgvs_id
    ) s
    LEFT JOIN (SELECT build, hgvs_id, bool_or(lower(trim(clinical_significance)) = 'pathogenic') AS vpat
               FROM verdicts GROUP BY build, hgvs_id) vp USING (build, hgvs_id)
),
-- Display rewrite of verdicts and labels, then the conflict split.
vdisp AS (
    SELECT p.build, p.hgvs_id, p.clinical_significance,
           CASE WHEN r = 'Conflicting'
                THEN CASE WHEN coalesce(a.anyp, FALSE) THEN 'Conflicting - some pathogenic'
                          ELSE 'Conflicting - none pathogenic' END
                ELSE r END AS verdict_display
    FROM (SELECT DISTINCT build, hgvs_id, clinical_significance,
                 replace(replace(replace(trim(clinical_significance),
                     'Conflicting interpretations of pathogenicity', 'Conflicting'),
                     'Benign/Likely benign', 'Benign / Likely benign'),
                     'Pathogenic/Likely pathogenic', 'Pathogenic / Likely pathogenic') AS r
          FROM (SELECT build, hgvs_id, clinical_significance FROM pervar
                UNION ALL SELECT DISTINCT build, hgvs_id, 'UNREPORTED' FROM lines WHERE hgvs_id IS NOT NULL)) p
    LEFT JOIN anyp a USING (build, hgvs_id)
),
-- Sentence-cased display text ('/ likely' restored to '/ Likely').
vtext AS (
    SELECT build, hgvs_id, clinical_significance, verdict_display,
           replace(upper(substr(verdict_display, 1, 1)) || lower(substr(verdict_display, 2)), '/ likely', '/ Likely') AS vd
    FROM vdisp
)

