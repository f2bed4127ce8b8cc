SELECT feature AS column_name, coalesce(sum(n) FILTER (level IS NULL), 0) / sum(n) AS missing_share,
       CASE WHEN place > 51 THEN 'after_lending'
            WHEN feature IN ('grade', 'sub_grade', 'int_rate') THEN 'rating'
            WHEN missing_share >= 0.9 THEN 'sparse'
            WHEN count(level) = 1 THEN 'constant'
            WHEN count(*) < 5 AND 10 * max(n) FILTER (level IS NOT NULL) >= 9 * sum(n) THEN 'dominant'
            WHEN is_free_text THEN 'free_text'
            ELSE 'kept' END AS verdict
FROM (
    SELECT feature, place, is_free_text, level, count(*) AS n
    FROM $loan_values
    WHERE is_bad IS NOT NULL AND feature != 'loan_status'
    GROUP BY ALL
)
GROUP BY feature, place, is_free_text
