SELECT feature AS column_name, count(x) AS n, 100 * n / count(*) AS valid_pct, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM $loan_values
WHERE is_number
GROUP BY feature
