, t AS (
    SELECT DISTINCT build, hgvs_id, coalesce(last_evaluated, '') AS d, accession AS a,
           review_status AS r, number_submitters AS n
    FROM ev
)
SELECT build, hgvs_id,
       list(d ORDER BY d DESC, a DESC NULLS LAST, r DESC NULLS LAST, n DESC NULLS LAST) AS dates,
       list(a ORDER BY d DESC, a DESC NULLS LAST, r DESC NULLS LAST, n DESC NULLS LAST) AS accessions,
       list(r ORDER BY d DESC, a DESC NULLS LAST, r DESC NULLS LAST, n DESC NULLS LAST) AS review_statuses,
       list(coalesce(CAST(n AS VARCHAR), '') ORDER BY d DESC, a DESC NULLS LAST, r DESC NULLS LAST, n DESC NULLS LAST)
           AS submitters
FROM t GROUP BY build, hgvs_id
