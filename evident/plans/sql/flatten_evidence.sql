SELECT build, hgvs_id, accession, condition, label, review_status, last_evaluated,
       number_submitters, gene_symbol, rsid, variant_id
FROM ev
