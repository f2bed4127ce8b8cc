SELECT feature AS column_name, count(DISTINCT level) AS distinct_values, bool_or(level IS NULL) AS has_missing,
       if(is_number AND distinct_values + has_missing::INT > 10, 'continuous', 'categorical') AS role
FROM $loan_values
WHERE feature != 'loan_status'
GROUP BY feature, is_number
