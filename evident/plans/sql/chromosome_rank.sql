SELECT chrom,
       CAST(CASE WHEN regexp_full_match(c, '[0-9]+') THEN CAST(c AS INTEGER)
                 WHEN c = 'x' THEN 24 WHEN c = 'y' THEN 25 WHEN c = 'mt' THEN 26
                 ELSE 30 END AS INTEGER) AS rank
FROM (SELECT DISTINCT chrom, regexp_replace(lower(trim(chrom)), '^chr', '') AS c
      FROM variant_calls WHERE chrom IS NOT NULL)
