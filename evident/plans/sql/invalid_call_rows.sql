SELECT study_id, line_no,
       CASE WHEN chrom IS NULL OR trim(chrom) = '' THEN 'chrom'
            WHEN pos IS NULL THEN 'pos'
            WHEN ref IS NULL OR trim(ref) = '' THEN 'ref'
            WHEN alt IS NULL OR trim(alt) = '' THEN 'alt' END AS reason
FROM lines
WHERE chrom IS NULL OR trim(chrom) = '' OR pos IS NULL OR ref IS NULL OR trim(ref) = ''
   OR alt IS NULL OR trim(alt) = ''
