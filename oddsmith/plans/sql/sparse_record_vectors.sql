WITH cells AS (
    SELECT row_id AS app_id, if(is_number, feature, feature || '=' || level) AS name, if(is_number, x, 1) AS entry
    FROM $credit_values
    WHERE origin = 'past'
), numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY name NULLS LAST) - 1)::INT AS dimension,
           (count(DISTINCT name) OVER ())::INT AS n_dims, name IS NOT NULL AND entry != 0 AS stored
    FROM cells
)
SELECT app_id, n_dims, coalesce(list(dimension ORDER BY dimension) FILTER (stored), []) AS indices,
       coalesce(list(entry ORDER BY dimension) FILTER (stored), []) AS entries
FROM numbered
GROUP BY ALL
