WITH numbers AS (
    SELECT feature, is_bad, x FROM $labelled_applications UNPIVOT (x FOR feature IN $numeric_features)
), buckets AS (
    SELECT feature, is_bad, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           unnest(range(1, 21))::INT AS bucket
    FROM numbers
    GROUP BY feature, is_bad
)
SELECT feature, is_bad, bucket, lo + (bucket - 1) * (hi - lo) / 20 AS bucket_low,
       lo + bucket * (hi - lo) / 20 AS bucket_up,
       count(*) FILTER (20 * (x - lo) >= (bucket - 1) * (hi - lo)
                        AND (20 * (x - lo) < bucket * (hi - lo) OR bucket = 20)) AS n
FROM buckets JOIN numbers USING (feature, is_bad)
GROUP BY ALL
