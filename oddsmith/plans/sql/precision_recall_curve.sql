SELECT bureau, threshold, (cum_good + cum_bad)::BIGINT AS flagged, cum_bad / flagged AS "precision",
       coalesce(cum_bad / all_bad, 0) AS recall
FROM $thresholds
