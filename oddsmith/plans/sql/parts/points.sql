SELECT app_id, is_bad, [duration, amount, income_rate, residence_info, age, num_credits, dependents]::DOUBLE[] AS point
FROM $labelled_applications
WHERE list_count(point) = 7
