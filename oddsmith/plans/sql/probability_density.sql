WITH ranges AS (
    SELECT bureau, is_bad, count(*) AS reports, if(min(p_bad) = max(p_bad), 0.5, 0) AS margin,
           min(p_bad) - margin AS lo, (max(p_bad) + margin - lo) / 100 AS width
    FROM $judged_reports
    GROUP BY bureau, is_bad
), buckets AS MATERIALIZED (
    SELECT *, lo + (bucket - 1) * width AS bucket_low FROM (SELECT *, unnest(range(1, 101))::INT AS bucket FROM ranges)
), counts AS (
    SELECT r.bureau, r.is_bad, bucket, count(*) AS found
    FROM $judged_reports AS r ASOF JOIN buckets
        AS b ON r.bureau = b.bureau AND r.is_bad = b.is_bad AND p_bad >= bucket_low
    GROUP BY ALL
)
SELECT bureau, is_bad, bucket, bucket_low, coalesce(found, 0) AS n, n / (reports * width) AS density
FROM buckets LEFT JOIN counts USING (bureau, is_bad, bucket)
