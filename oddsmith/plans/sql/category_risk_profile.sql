SELECT feature, level, count(*) AS n, n / sum(n) OVER own AS row_share, avg(is_bad) AS bad_rate,
       100 * sum(count(level)) OVER own / sum(n) OVER own AS valid_pct
FROM $labelled_applications UNPIVOT INCLUDE NULLS (level FOR feature IN $coded_features)
GROUP BY feature, level
WINDOW own AS (PARTITION BY feature)
