SELECT build, hgvs_id, verdict, edge FROM bfam
