WITH statuses AS (
    SELECT loan_status, count(*) AS loans,
           CASE WHEN loan_status IN ('Current', 'Fully Paid') THEN 0
                WHEN loan_status IN ('Charged Off', 'Late (16-30 days)', 'Late (31-120 days)') THEN 1
                WHEN loan_status = 'In Grace Period' THEN 2
                ELSE 3 END AS label
    FROM loan_book
    WHERE loan_status IS NOT NULL
    GROUP BY loan_status
)
SELECT *, (sum(loans) OVER (PARTITION BY label))::BIGINT AS label_loans,
       sum(if(label = 0, loans, 0)) OVER () / sum(if(label = 1, loans, NULL)) OVER () AS good_to_bad
FROM statuses
