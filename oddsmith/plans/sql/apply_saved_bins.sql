SELECT row_id AS loan_id, list(bin_no ORDER BY feature) AS bins, (count(*) - count(bin_no))::INT AS unbinned
FROM $binned_values
WHERE origin = 'loan'
GROUP BY row_id
