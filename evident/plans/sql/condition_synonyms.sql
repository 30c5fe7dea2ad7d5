, given AS (
    SELECT build, hgvs_id, condition,
           CASE WHEN is_flat THEN flat_synonyms ELSE json_extract(cond, '$.synonyms') END AS j
    FROM conds
), names AS (
    SELECT build, hgvs_id, condition,
           unnest(CASE json_type(j) WHEN 'ARRAY' THEN json_extract_string(j, '$[*]')
                                    WHEN 'VARCHAR' THEN [json_extract_string(j, '$')] END) AS synonym
    FROM given
)
SELECT c.build, c.hgvs_id, c.condition,
       array_to_string(list_sort(list(DISTINCT n.synonym) FILTER (WHERE n.synonym IS NOT NULL)), ', ') AS synonyms
FROM (SELECT DISTINCT build, hgvs_id, condition FROM ev WHERE condition IS NOT NULL) c
LEFT JOIN names n USING (build, hgvs_id, condition)
GROUP BY c.build, c.hgvs_id, c.condition
