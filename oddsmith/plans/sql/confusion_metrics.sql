SELECT bureau,
       count(*) FILTER (p_bad >= 0.5 AND is_bad = 1) AS true_bad,
       count(*) FILTER (p_bad >= 0.5 AND is_bad = 0) AS false_bad,
       count(*) FILTER (p_bad < 0.5 AND is_bad = 0) AS true_good,
       count(*) FILTER (p_bad < 0.5 AND is_bad = 1) AS false_good,
       if(true_bad = 0, 0, true_bad / (true_bad + false_good)) AS recall,
       if(true_bad = 0, 0, true_bad / (true_bad + false_bad)) AS "precision",
       if(true_bad = 0, 0, 2 * recall * "precision" / (recall + "precision")) AS f1,
       (true_bad + true_good) / count(*) AS accuracy
FROM $judged_reports
GROUP BY bureau
