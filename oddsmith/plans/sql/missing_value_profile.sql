WITH counts AS (
    SELECT feature AS column_name, count(*) - count(level) AS missing,
           count(*) AS loans FROM $loan_values GROUP BY feature
    UNION ALL
    SELECT 'loan_id', 0, count(*) FROM loan_book
), shares AS (
    SELECT column_name, missing, missing / loans AS missing_share, least(10 * missing // loans + 1, 10)::INT AS bucket
    FROM counts
)
SELECT *, (count(*) OVER (PARTITION BY bucket))::INT AS bucket_columns FROM shares
