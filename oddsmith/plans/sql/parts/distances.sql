-- Brute force, for small tables only.
WITH points AS MATERIALIZED $points
SELECT a.app_id, a.is_bad, b.app_id AS other_id, b.is_bad AS other_is_bad, list_distance(a.point, b.point) AS distance
FROM points AS a JOIN points AS b ON a.app_id != b.app_id
