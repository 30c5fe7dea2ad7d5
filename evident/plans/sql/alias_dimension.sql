, base AS (
    SELECT trim(label) AS label, CAST(trim(sort_order) AS INTEGER) AS sort_order, color_rgb,
           list_filter(list_transform(coalesce(string_split(alias, ','), []), lambda x: trim(x)), lambda x: x <> '') AS aliases
    FROM significance_categories
), keys AS (
    SELECT label AS lookup_key, label, sort_order, color_rgb FROM base
    UNION ALL SELECT lower(label), label, sort_order, color_rgb FROM base
    UNION ALL SELECT a, label, sort_order, color_rgb FROM (SELECT unnest(aliases) AS a, * FROM base)
    UNION ALL SELECT lower(a), label, sort_order, color_rgb FROM (SELECT unnest(aliases) AS a, * FROM base)
)
SELECT lookup_key, label, sort_order, color_rgb FROM keys
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY sort_order DESC) = 1
