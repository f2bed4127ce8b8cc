WITH weights AS (
    SELECT request_id, map(list(r.feature), list(woe)) AS w, count(woe) = 9 AS usable
    FROM $live_requests UNPIVOT INCLUDE NULLS (own FOR feature IN $unordered_codes) AS r
    LEFT JOIN $credit_woe AS fitted ON fitted.feature = r.feature AND level IS NOT DISTINCT FROM own
    GROUP BY request_id
    HAVING NOT bool_or(own IS NULL AND woe IS NULL)
)
SELECT request_id, w['credit_history'] AS credit_history_woe, w['purpose'] AS purpose_woe,
       w['personal_status'] AS personal_status_woe, w['other_debtors'] AS other_debtors_woe,
       w['inst_plans'] AS inst_plans_woe, w['housing'] AS housing_woe, w['job'] AS job_woe,
       w['telephone'] AS telephone_woe, w['foreign_worker'] AS foreign_worker_woe, usable
FROM weights
