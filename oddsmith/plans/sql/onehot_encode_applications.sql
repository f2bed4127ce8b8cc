WITH vocabulary AS (
    SELECT feature, level, bool_or(level IS NULL) OVER (PARTITION BY feature) AS has_null,
           list_position(['credit_history', 'purpose', 'personal_status', 'other_debtors', 'inst_plans', 'housing',
                          'job', 'telephone', 'foreign_worker'], feature) AS place
    FROM credit_apps UNPIVOT INCLUDE NULLS (level FOR feature IN $unordered_codes)
    GROUP BY feature, level
), tests AS (
    SELECT request_id, place, level, own IS NOT DISTINCT FROM level AS hit, own IS NULL AND NOT has_null AS new_null
    FROM $live_requests UNPIVOT INCLUDE NULLS (own FOR feature IN $unordered_codes)
    JOIN vocabulary USING (feature)
)
SELECT request_id, CASE WHEN bool_or(new_null) THEN 'new_null' WHEN sum(hit::INT) < 9 THEN 'unseen' ELSE 'ok' END
           AS status,
       if(status = 'ok', list(hit::INT ORDER BY place, level NULLS LAST), NULL) AS indicators,
       if(status = 'ok', list(level ORDER BY place) FILTER (hit), NULL) AS decoded
FROM tests
GROUP BY request_id
