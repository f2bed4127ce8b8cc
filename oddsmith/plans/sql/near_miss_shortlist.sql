WITH shortlist AS (
    SELECT unnest(min_by(other_id, (distance, other_id), 3)) AS app_id
    FROM $distances AS pairs
    WHERE is_bad = 1 AND other_is_bad = 0
    GROUP BY pairs.app_id
)
SELECT app_id, is_bad, list_avg(min(distance, 3)) AS mean_distance
FROM $distances SEMI JOIN shortlist USING (app_id)
WHERE other_is_bad = 1
GROUP BY app_id, is_bad
QUALIFY row_number() OVER (ORDER BY round(mean_distance, 6) DESC, app_id) <= (SELECT sum(is_bad) FROM $points)
UNION ALL
SELECT app_id, is_bad, NULL FROM $points WHERE is_bad = 1
