WITH encoded AS (
    SELECT feature, is_bad, woe FROM $binned_values
    WHERE origin = 'past' AND is_bad IS NOT NULL
    QUALIFY bool_and(woe IS NOT NULL) OVER (PARTITION BY row_id)
), statistics AS (
    SELECT feature, var_pop(woe) AS variance,
           sum((class_mean - mean) ** 2) / (nullif(sum((woe - class_mean) ** 2), 0) / (count(*) - 2)) AS f_score
    FROM (
        SELECT *, avg(woe) OVER (PARTITION BY feature) AS mean,
               avg(woe) OVER (PARTITION BY feature, is_bad) AS class_mean
        FROM encoded
    )
    GROUP BY feature
)
SELECT feature, variance, variance > 0.01 AS kept_by_variance, f_score,
       (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS f_rank, f_rank <= 15 AS kept_by_f
FROM statistics
