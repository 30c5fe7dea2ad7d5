, v AS (
    SELECT DISTINCT build, hgvs_id, regexp_replace(lower(trim(chrom)), '^chr', '') AS chrom, pos AS a,
           pos + greatest(len(trim(ref)), 1) - 1 AS b
    FROM lines l
    WHERE hgvs_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.build = l.build AND c.hgvs_id = l.hgvs_id)
), r AS (
    SELECT * FROM (
        SELECT build, hgvs_id AS record_hgvs_id, regexp_replace(lower(trim(json_extract_string(payload, '$.chrom'))), '^chr', '') AS chrom,
               CAST(json_extract(payload, '$.' || build || '.start') AS BIGINT) AS s,
               CAST(json_extract(payload, '$.' || build || '.end') AS BIGINT) AS e
        FROM cur)
    WHERE s <= e
), near AS (
    SELECT v.build, v.hgvs_id, r.record_hgvs_id, greatest(0, r.s - v.b, v.a - r.e) AS distance
    FROM v LEFT JOIN r USING (build, chrom)
    QUALIFY rank() OVER (PARTITION BY v.build, v.hgvs_id ORDER BY greatest(0, r.s - v.b, v.a - r.e)) = 1
), sets AS (
    SELECT build, hgvs_id AS record_hgvs_id, list_sort(list(DISTINCT clinical_significance)) AS verdicts
    FROM verdicts WHERE clinical_significance IS NOT NULL GROUP BY build, hgvs_id
)
SELECT build, hgvs_id, record_hgvs_id, CASE WHEN record_hgvs_id IS NOT NULL THEN distance END,
       CASE WHEN record_hgvs_id IS NOT NULL THEN coalesce(verdicts, ['UNREPORTED']) END
FROM near LEFT JOIN sets USING (build, record_hgvs_id)
