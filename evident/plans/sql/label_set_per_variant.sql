SELECT build, hgvs_id, labels, CAST(len(labels) AS INTEGER) AS n_labels FROM labelsets
