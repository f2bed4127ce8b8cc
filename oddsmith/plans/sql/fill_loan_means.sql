SELECT loan_id,
       coalesce(COLUMNS($measure_names), avg(if(is_bad IS NULL, NULL, COLUMNS($measure_names))) OVER ()) AS "\0"
FROM (SELECT loan_id, if(isfinite(COLUMNS($measure_names)), COLUMNS($measure_names), NULL) AS "\0" FROM loan_book)
LEFT JOIN (SELECT loan_id, is_bad FROM $labelled_loans) USING (loan_id)
