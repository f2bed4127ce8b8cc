SELECT loan_id, if(emp_title IS NULL, NULL, dense_rank() OVER (ORDER BY emp_title NULLS LAST) - 1) AS code,
       emp_title AS decoded
FROM loan_book
