SELECT build, hgvs_id, accession, array_to_string(list_sort(list(DISTINCT condition)), '; ') AS condition_names
FROM ev WHERE condition IS NOT NULL GROUP BY build, hgvs_id, accession
