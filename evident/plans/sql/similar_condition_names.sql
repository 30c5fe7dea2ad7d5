, names AS (
    SELECT trim(regexp_replace(lower(condition), '\s+', ' ', 'g')) AS name, count(DISTINCT (build, hgvs_id)) AS n
    FROM ev WHERE condition IS NOT NULL GROUP BY 1
), parts AS (
    SELECT name, n, list_distinct(list_transform(range(1, greatest(len(name) - 2, 1) + 1), lambda i: substr(name, i, 3))) AS p
    FROM names WHERE name <> ''
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.p, b.p)) AS common, len(a.p) + len(b.p) AS both_sizes, a.n AS n_a, b.n AS n_b
    FROM parts a JOIN parts b ON a.name < b.name
)
SELECT name_a, name_b, common / (both_sizes - common) AS similarity, n_a, n_b FROM pairs WHERE 5 * common >= 4 * (both_sizes - common)
