-- Per bureau and distinct probability: its reports, those from there up, and all of the bureau's.
SELECT bureau, p_bad AS threshold, sum(1 - is_bad) AS good, sum(is_bad) AS bad,
       sum(good) OVER riskier AS cum_good, sum(bad) OVER riskier AS cum_bad,
       nullif(sum(good) OVER own, 0) AS all_good, nullif(sum(bad) OVER own, 0) AS all_bad
FROM $judged_reports
GROUP BY bureau, p_bad
WINDOW own AS (PARTITION BY bureau), riskier AS (PARTITION BY bureau ORDER BY p_bad DESC)
