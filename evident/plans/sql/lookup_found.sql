SELECT DISTINCT l.build, l.hgvs_id FROM lines l
WHERE l.hgvs_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM annotation_records a WHERE a.build = l.build AND a.hgvs_id = l.hgvs_id)
