-- The score of every past application, online request and loan.
SELECT origin, row_id, is_bad, used.base_points, list(c.points ORDER BY v.feature) AS points,
       coalesce(list(v.feature ORDER BY v.feature) FILTER (c.points IS NULL), []) AS unbinned,
       if(count(c.points) = count(*), used.base_points + sum(c.points), NULL)::INT AS score
FROM $binned_values AS v
JOIN (SELECT DISTINCT model_name, feature, base_points FROM $cards) AS used USING (model_name, feature)
LEFT JOIN $cards AS c USING (model_name, feature, bin_no)
GROUP BY origin, row_id, is_bad, used.base_points
