-- One row per past or online application and feature.
SELECT origin, row_id, is_bad, feature, level, is_number, if(is_number, try_cast(level AS DOUBLE), NULL) AS x
FROM (
    SELECT origin, row_id, is_bad, COLUMNS(* EXCLUDE (origin, row_id, is_bad))::VARCHAR
    FROM (
        SELECT 'past' AS origin, app_id AS row_id, if(target IN (1, 2), target - 1, NULL) AS is_bad,
               * EXCLUDE (app_id, target)
        FROM credit_apps
        UNION ALL
        SELECT 'live', request_id, NULL, * EXCLUDE (request_id, applied_at, received_at) FROM $live_requests
    )
) UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (origin, row_id, is_bad))))
JOIN (
    SELECT column_name AS feature, column_type = 'INTEGER' AS is_number FROM (DESCRIBE SELECT * FROM credit_apps)
) USING (feature)
