SELECT build, hgvs_id, min(pos) AS pos, count(*) AS n_lines
FROM lines WHERE hgvs_id IS NOT NULL GROUP BY build, hgvs_id
