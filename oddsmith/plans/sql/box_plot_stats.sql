WITH numbers AS (
    SELECT feature, x::DOUBLE AS x
    FROM (SELECT DISTINCT * FROM credit_orders) UNPIVOT INCLUDE NULLS (x FOR feature IN $numeric_features)
), boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS up_fence
    FROM numbers
    GROUP BY feature
)
SELECT feature, count(x) AS n, q1, median, q3,
       least(min(x) FILTER (x >= low_fence), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= up_fence), q3) AS whisker_up,
       count(*) FILTER (x < low_fence) AS outliers_low, count(*) FILTER (x > up_fence) AS outliers_up
FROM numbers JOIN boxes USING (feature)
GROUP BY feature, q1, median, q3
