, v AS (
    SELECT DISTINCT build, hgvs_id, chrom, pos, ref, alt FROM lines WHERE hgvs_id IS NOT NULL
), spelled AS (
    SELECT build, hgvs_id AS id, FALSE AS is_record, chrom, pos, ref, alt FROM v
    UNION ALL
    SELECT build, hgvs_id, TRUE, json_extract_string(payload, '$.chrom'),
           CAST(json_extract(payload, '$.' || build || '.start') AS BIGINT),
           json_extract_string(payload, '$.ref'), json_extract_string(payload, '$.alt')
    FROM cur
), upper_case AS (
    SELECT build, id, is_record, regexp_replace(lower(trim(chrom)), '^chr', '') AS chrom, pos,
           upper(trim(ref)) AS r, upper(trim(alt)) AS a
    FROM spelled
), ends AS (
    SELECT *, list_max(list_filter(range(0, least(len(r), len(a)) + 1), lambda n: right(r, n) = right(a, n))) AS e
    FROM upper_case WHERE r <> '' AND a <> '' AND r <> a AND pos IS NOT NULL AND chrom IS NOT NULL
), cut AS (
    SELECT build, id, is_record, chrom, pos, left(r, len(r) - e) AS r, left(a, len(a) - e) AS a FROM ends
), starts AS (
    SELECT *, list_max(list_filter(range(0, least(len(r), len(a)) + 1), lambda n: left(r, n) = left(a, n))) AS s FROM cut
), change AS (
    SELECT build, id, is_record, chrom, pos + s AS pos, substr(r, s + 1) AS r, substr(a, s + 1) AS a FROM starts
), found AS (
    SELECT DISTINCT v.build, v.hgvs_id, v.hgvs_id AS record_hgvs_id, 'id' AS match FROM v JOIN cur USING (build, hgvs_id)
    UNION ALL
    SELECT DISTINCT x.build, x.id, y.id, 'allele' FROM change x JOIN change y USING (build, chrom, pos, r, a)
    WHERE NOT x.is_record AND y.is_record AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.build = x.build AND c.hgvs_id = x.id)
), sets AS (
    SELECT build, hgvs_id, list_sort(list(DISTINCT clinical_significance)) AS verdicts
    FROM verdicts WHERE clinical_significance IS NOT NULL GROUP BY build, hgvs_id
)
SELECT i.build, i.hgvs_id, f.record_hgvs_id, f.match, coalesce(s.verdicts, ['UNREPORTED'])
FROM (SELECT DISTINCT build, hgvs_id FROM v) i LEFT JOIN found f USING (build, hgvs_id)
LEFT JOIN sets s ON s.build = i.build AND s.hgvs_id = f.record_hgvs_id
