SELECT * EXCLUDE (target), target - 1 AS is_bad FROM credit_apps WHERE target IN (1, 2)
