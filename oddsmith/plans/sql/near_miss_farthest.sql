SELECT app_id, is_bad, list_avg(max(distance, 3)) AS mean_distance
FROM $distances
WHERE is_bad = 0 AND other_is_bad = 1
GROUP BY app_id, is_bad
QUALIFY row_number() OVER (ORDER BY round(mean_distance, 6), app_id) <= (SELECT sum(is_bad) FROM $points)
UNION ALL
SELECT app_id, is_bad, NULL FROM $points WHERE is_bad = 1
