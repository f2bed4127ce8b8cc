SELECT * EXCLUDE (loan_status), (loan_status NOT IN ('Current', 'Fully Paid'))::INT AS is_bad
FROM loan_book
WHERE loan_status IN ('Current', 'Fully Paid', 'Charged Off', 'Late (16-30 days)', 'Late (31-120 days)')
