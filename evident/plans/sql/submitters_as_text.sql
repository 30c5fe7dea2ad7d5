SELECT DISTINCT build, hgvs_id, accession,
       coalesce(CAST(number_submitters AS VARCHAR), '') AS submitters_text
FROM ev
