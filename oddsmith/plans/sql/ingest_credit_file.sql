WITH split AS (
    SELECT line_id, regexp_extract_all(raw_line, '[^ \t]+') AS fields FROM credit_file_lines
), judged AS (
    SELECT line_id,
           CASE WHEN len(fields) != 21 THEN 'field_count'
                WHEN NOT list_bool_and([
                    n = 'NA' OR (n SIMILAR TO '[+-]?[0-9]+' AND try_cast(n AS INT) IS NOT NULL)
                    FOR n IN list_select(fields, [2, 5, 8, 11, 13, 16, 18])]) THEN 'number'
                WHEN fields[21] NOT IN ('1', '2') THEN 'target' END AS problem,
           if(problem IS NULL, [nullif(field, 'NA') FOR field IN fields], NULL) AS f
    FROM split
    WHERE len(fields) > 0
)
SELECT line_id, problem, f[1] AS status_account, f[2]::INT AS duration, f[3] AS credit_history, f[4] AS purpose,
       f[5]::INT AS amount, f[6] AS saving_account, f[7] AS present_emp, f[8]::INT AS income_rate,
       f[9] AS personal_status, f[10] AS other_debtors, f[11]::INT AS residence_info, f[12] AS property,
       f[13]::INT AS age, f[14] AS inst_plans, f[15] AS housing, f[16]::INT AS num_credits, f[17] AS job,
       f[18]::INT AS dependents, f[19] AS telephone, f[20] AS foreign_worker, f[21]::INT - 1 AS is_bad
FROM judged
