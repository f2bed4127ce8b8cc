WITH nearest AS MATERIALIZED (
    SELECT app_id, is_bad, min_by(other_id, (distance, other_id)) AS nearest_id FROM $distances GROUP BY ALL
)
SELECT own.*, other.nearest_id = own.app_id AND other.is_bad != own.is_bad AS in_link,
       in_link AND own.is_bad = 0 AS removed
FROM nearest AS own JOIN nearest AS other ON other.app_id = own.nearest_id
