-- The loan book's columns with their place in the table.
SELECT column_name AS feature, column_type = 'DOUBLE' AS is_number, place,
       place BETWEEN 3 AND 30 AS is_measure, place BETWEEN 31 AND 39 AS is_category,
       place BETWEEN 40 AND 42 AS is_free_text
FROM (SELECT *, row_number() OVER () AS place FROM (DESCRIBE SELECT * FROM loan_book))
