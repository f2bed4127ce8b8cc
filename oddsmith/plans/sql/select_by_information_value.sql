WITH shares AS (
    SELECT feature,
           coalesce(nullif(sum(is_bad) / sum(sum(is_bad)) OVER own, 0), 0.00001) AS b,
           coalesce(nullif(sum(1 - is_bad) / sum(sum(1 - is_bad)) OVER own, 0), 0.00001) AS g
    FROM $binned_values
    WHERE origin = 'loan' AND is_bad IS NOT NULL
    GROUP BY feature, bin_no
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, sum((b - g) * ln(b / g)) AS iv,
       (row_number() OVER (ORDER BY round(iv, 9) DESC, feature))::INT AS iv_rank,
       iv >= 0.01 AND iv < 5 AS kept
FROM shares
GROUP BY feature
