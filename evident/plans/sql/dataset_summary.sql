, ids AS (
    SELECT study_id, build, hgvs_id, bool_or(status = 'reported') AS rep
    FROM annotated WHERE hgvs_id IS NOT NULL GROUP BY study_id, build, hgvs_id
), c AS (
    SELECT i.study_id, count(DISTINCT e.condition) AS n_cond, count(DISTINCT e.gene_symbol) AS n_gene
    FROM ids i JOIN ev e USING (build, hgvs_id) GROUP BY i.study_id
), t AS (
    SELECT a.study_id, count(ids.hgvs_id) AS total, count(*) FILTER (WHERE rep) AS n_rep
    FROM (SELECT DISTINCT study_id FROM annotated) a LEFT JOIN ids USING (study_id) GROUP BY a.study_id
), rows AS (
    SELECT study_id, 'Input variants' AS category, 'Total #' AS label, total AS n, 1 AS order_index FROM t
    UNION ALL SELECT study_id, 'Input variants', '# in database', n_rep, 2 FROM t WHERE n_rep > 0
    UNION ALL SELECT study_id, 'Input variants', '# NOT currently in database', total - n_rep, 3 FROM t WHERE total - n_rep > 0
    UNION ALL SELECT t.study_id, 'Conditions', '# of distinct conditions', coalesce(c.n_cond, 0), 4 FROM t LEFT JOIN c USING (study_id)
    UNION ALL SELECT t.study_id, 'Genes', '# of distinct symbols', coalesce(c.n_gene, 0), 5 FROM t LEFT JOIN c USING (study_id)
)
SELECT study_id, category, label, CAST(n AS BIGINT) AS n, CAST(order_index AS INTEGER) AS order_index FROM rows
