-- One row per loan and column. `level` is the value as text and `x` as a number; both are null if it is missing.
SELECT loan_id, is_bad, c.*, if(is_number AND raw NOT LIKE '%nan', try_cast(raw AS DOUBLE) + 0, NULL) AS x,
       if(is_number, x::VARCHAR, raw) AS level
FROM (SELECT loan_id, COLUMNS(* EXCLUDE (loan_id))::VARCHAR FROM loan_book)
     UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (loan_id))))
JOIN $loan_columns AS c USING (feature)
LEFT JOIN (SELECT loan_id, is_bad FROM $labelled_loans) USING (loan_id)
