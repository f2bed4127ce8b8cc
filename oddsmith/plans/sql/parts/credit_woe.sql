-- The weight of evidence of every code among the labelled applications.
SELECT feature, level, ln(b / g) AS woe, (b - g) * ln(b / g) AS iv_part
FROM (
    SELECT feature, level,
           coalesce(nullif(sum(is_bad) / sum(sum(is_bad)) OVER own, 0), 0.00001) AS b,
           coalesce(nullif(sum(1 - is_bad) / sum(sum(1 - is_bad)) OVER own, 0), 0.00001) AS g
    FROM $labelled_applications UNPIVOT INCLUDE NULLS (level FOR feature IN $coded_features)
    GROUP BY feature, level
    WINDOW own AS (PARTITION BY feature)
)
