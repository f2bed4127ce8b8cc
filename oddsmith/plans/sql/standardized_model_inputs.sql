WITH encoded AS (
    SELECT origin, row_id, v.feature,
           if(is_number, coalesce(x, avg(x) FILTER (origin = 'past') OVER (PARTITION BY v.feature)), woe) AS value
    FROM $credit_values AS v
    LEFT JOIN $credit_woe AS fitted ON fitted.feature = v.feature AND fitted.level IS NOT DISTINCT FROM v.level
    WHERE origin = 'live' OR is_bad IS NOT NULL
), scales AS (
    SELECT feature, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM encoded
    WHERE origin = 'past'
    GROUP BY feature
), scores AS (
    SELECT origin, row_id, map(list(feature), list((value - mean) / deviation)) AS z
    FROM encoded JOIN scales USING (feature)
    GROUP BY ALL
)
SELECT origin, row_id, z['status_account'] AS status_account_z, z['duration'] AS duration_z,
       z['credit_history'] AS credit_history_z, z['purpose'] AS purpose_z, z['amount'] AS amount_z,
       z['saving_account'] AS saving_account_z, z['present_emp'] AS present_emp_z, z['income_rate'] AS income_rate_z,
       z['personal_status'] AS personal_status_z, z['other_debtors'] AS other_debtors_z,
       z['residence_info'] AS residence_info_z, z['property'] AS property_z, z['age'] AS age_z,
       z['inst_plans'] AS inst_plans_z, z['housing'] AS housing_z, z['num_credits'] AS num_credits_z,
       z['job'] AS job_z, z['dependents'] AS dependents_z, z['telephone'] AS telephone_z,
       z['foreign_worker'] AS foreign_worker_z
FROM scores
