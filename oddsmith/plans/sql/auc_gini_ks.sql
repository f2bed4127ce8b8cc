SELECT bureau, sum(t.good)::BIGINT AS good, sum(t.bad)::BIGINT AS bad,
       sum(t.bad * (all_good - cum_good + t.good / 2)) / max(all_good * all_bad) AS auc, 2 * auc - 1 AS gini,
       max(cum_bad / all_bad - cum_good / all_good) AS ks,
       if(auc IS NULL, NULL, max_by(threshold, (cum_bad * all_good - cum_good * all_bad, threshold))) AS ks_threshold
FROM $thresholds AS t
GROUP BY bureau
