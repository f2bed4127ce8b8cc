WITH scores AS MATERIALIZED (SELECT * FROM $scores),
candidates AS (
    SELECT score, sum(sum(is_bad)) OVER rising AS cum_bad, sum(sum(1 - is_bad)) OVER rising AS cum_good,
           sum(sum(is_bad)) OVER () AS all_bad, sum(sum(1 - is_bad)) OVER () AS all_good
    FROM scores
    WHERE origin = 'past' AND is_bad IS NOT NULL AND score IS NOT NULL
    GROUP BY score
    WINDOW rising AS (ORDER BY score)
),
best AS (
    SELECT first(score ORDER BY cum_bad * all_good - cum_good * all_bad DESC, score) AS cutoff
    FROM candidates
    WHERE all_bad > 0 AND all_good > 0
),
shortfalls AS (SELECT *, max(points) OVER (PARTITION BY model_name, feature) - points AS shortfall FROM $cards),
reasons AS (
    SELECT row_id, list(feature ORDER BY shortfall DESC, feature) AS features
    FROM $binned_values JOIN shortfalls USING (model_name, feature, bin_no)
    WHERE origin = 'live' AND shortfall > 0
    GROUP BY row_id
)
SELECT row_id AS request_id, score, cutoff,
       CASE WHEN score <= cutoff THEN 'decline' WHEN score > cutoff THEN 'approve' ELSE 'refer' END AS decision,
       if(decision = 'decline', coalesce(features, []), []) AS reasons
FROM scores LEFT JOIN reasons USING (row_id), best
WHERE origin = 'live'
