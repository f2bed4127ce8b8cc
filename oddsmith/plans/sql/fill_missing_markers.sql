SELECT loan_id,
       if(isfinite(COLUMNS($measure_names)), COLUMNS($measure_names), -7777) AS "\0",
       coalesce(COLUMNS([
           'term', 'emp_length', 'home_ownership', 'verification_status', 'purpose', 'addr_state',
           'application_type', 'pymnt_plan', 'disbursement_method']), 'NA') AS "\0"
FROM loan_book
WHERE loan_id IN (SELECT loan_id FROM $loan_values WHERE level IS NOT NULL)
