WITH categories AS MATERIALIZED (SELECT loan_id, feature, place, level FROM $loan_values WHERE is_category)
SELECT loan_id, list((level IS NOT DISTINCT FROM known)::INT ORDER BY place, known) AS indicators,
       coalesce(list(feature || '_' || known ORDER BY place) FILTER (level = known), []) AS active
FROM categories JOIN (SELECT DISTINCT feature, level AS known FROM categories WHERE level IS NOT NULL) USING (feature)
GROUP BY loan_id
