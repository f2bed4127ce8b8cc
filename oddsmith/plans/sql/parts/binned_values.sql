-- Every value that a saved model bins, with its bin if it has one.
SELECT v.*, coalesce(own.bin_no, fallback.bin_no) AS bin_no, coalesce(own.woe, fallback.woe) AS woe
FROM (
    SELECT 'credit' AS model_name, origin, row_id, is_bad, feature, level, x FROM $credit_values
    UNION ALL
    SELECT 'loan', 'loan', loan_id, is_bad, feature, level, x FROM $loan_values
) AS v
SEMI JOIN model_bins USING (model_name, feature)
LEFT JOIN model_bins AS own
    ON own.model_name = v.model_name AND own.feature = v.feature
    AND ((own.kind = 'range' AND x > own.bin_low AND x <= own.bin_up)
         OR (own.kind = 'levels' AND list_contains(own.members, level)))
LEFT JOIN model_bins AS fallback
    ON fallback.model_name = v.model_name AND fallback.feature = v.feature AND fallback.kind = 'missing'
