SELECT feature, count(level) AS n, 100 * n / count(*) AS valid_pct, count(DISTINCT level) AS levels
FROM $clean_orders UNPIVOT INCLUDE NULLS (level FOR feature IN $coded_features)
GROUP BY feature
UNION ALL BY NAME
SELECT feature, count(x) AS n, 100 * n / count(*) AS valid_pct, avg(x) AS mean, stddev_samp(x) AS std,
       min(x)::DOUBLE AS minimum, max(x)::DOUBLE AS maximum
FROM $clean_orders UNPIVOT INCLUDE NULLS (x FOR feature IN $numeric_features)
GROUP BY feature
