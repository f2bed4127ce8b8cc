SELECT app_id, is_bad, min_by(other_id, (distance, other_id), 3) AS neighbour_ids,
       list_sum(min_by(other_is_bad, (distance, other_id), 3))::INT AS bad_neighbours,
       is_bad = 0 AND bad_neighbours >= 2 AS removed
FROM $distances
GROUP BY app_id, is_bad
