SELECT feature, level, count(*) FILTER (is_bad = 0) AS good, count(*) FILTER (is_bad = 1) AS bad
FROM $loan_values
WHERE is_bad IS NOT NULL AND (is_category OR is_free_text)
GROUP BY ALL
