SELECT build, hgvs_id, verdict, step FROM pfam
