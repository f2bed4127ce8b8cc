SELECT feature, level, good, bad, if(both_classes, ln(b / g), NULL) AS woe, (b - g) * woe AS iv_part
FROM (
    SELECT *, sum(bad) OVER own > 0 AND sum(good) OVER own > 0 AS both_classes,
           if(bad = 0, 0.00001, bad / sum(bad) OVER own) AS b, if(good = 0, 0.00001, good / sum(good) OVER own) AS g
    FROM $loan_levels
    WINDOW own AS (PARTITION BY feature)
)
