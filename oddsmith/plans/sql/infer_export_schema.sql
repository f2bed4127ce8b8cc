WITH lines AS (
    SELECT line_no, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields FROM loan_file_lines
), fields AS (
    SELECT line_no, generate_subscripts(fields, 1)::INT AS column_no,
           regexp_replace(unnest(fields), '^"(.*)"$', '\1') AS field
    FROM lines
    WHERE len(fields) = 66
)
SELECT column_no, column_name, count(*) FILTER (field != '') AS filled,
       count(*) FILTER (field SIMILAR TO '[+-]?[0-9]{1,18}') AS integers,
       count(*) FILTER (field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS numbers,
       CASE WHEN integers = count(*) THEN 'bigint' WHEN numbers = filled THEN 'double' ELSE 'string' END
           AS inferred_type
FROM fields
JOIN (SELECT DISTINCT column_no, field AS column_name FROM fields WHERE line_no = 2) USING (column_no)
WHERE line_no > 2
GROUP BY column_no, column_name
