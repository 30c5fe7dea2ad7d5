SELECT build, hgvs_id, gene_symbol,
       CASE json_type(payload, '$.gene') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
            ELSE 'absent' END AS gene_shape
FROM rec
