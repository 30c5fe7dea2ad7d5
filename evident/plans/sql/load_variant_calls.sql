SELECT study_id, line_no, build, hgvs_id, chrom, pos, ref, alt, dbsnp_id, consequence, p_value, odds_ratio
FROM lines
