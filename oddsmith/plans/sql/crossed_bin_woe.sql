WITH bins AS MATERIALIZED (
    SELECT row_id, is_bad, feature, coalesce(bin_no, 0) AS bin_no
    FROM $binned_values
    WHERE origin = 'past' AND is_bad IS NOT NULL
      AND feature NOT IN ('duration', 'other_debtors', 'inst_plans', 'telephone', 'foreign_worker')
), counts AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin_no AS bin_a, b.bin_no AS bin_b,
           count(*) FILTER (a.is_bad = 0) AS good, count(*) FILTER (a.is_bad = 1) AS bad
    FROM bins AS a JOIN bins AS b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY ALL
), shares AS (
    SELECT *, if(bad = 0, 0.00001, bad / sum(bad) OVER own) AS b, if(good = 0, 0.00001, good / sum(good) OVER own) AS g
    FROM counts
    WINDOW own AS (PARTITION BY feature_a, feature_b)
)
SELECT * EXCLUDE (b, g), ln(b / g) AS woe, sum((b - g) * ln(b / g)) OVER (PARTITION BY feature_a, feature_b) AS pair_iv
FROM shares
