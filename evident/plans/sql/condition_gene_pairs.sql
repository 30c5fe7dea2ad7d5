SELECT build, condition, gene_symbol, count(DISTINCT hgvs_id) AS n_variants,
       count(DISTINCT accession) AS n_accessions,
       count(DISTINCT hgvs_id) FILTER (WHERE label = 'Pathogenic') AS n_pathogenic
FROM ev
WHERE condition IS NOT NULL AND gene_symbol IS NOT NULL AND condition NOT IN ('not provided', 'not specified')
GROUP BY build, condition, gene_symbol
